"""Jobs that process CSV exports of people data.

Exports are read from the ``csv_files`` table, or from files in ``csv_folder`` if it is given. Set ``large_files``
for files too large to fit in memory; this mode converts CRLF to LF inside quoted fields.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide
from pyspark.sql.types import LongType, StringType, StructField, StructType

from flintwork.functions.numbers import parse_integer, to_wide_decimal
from flintwork.operators.skew import lookup_join
from flintwork.sizing import repartition_if_small, materialize_if_large
from flintwork.sources.csv import (
    list_csv_folder,
    parse_csv_files,
    read_csv_folder,
    read_large_csv_files,
    split_by_schema,
)
from flintwork.sources.parquet import overwrite_parquet
from flintwork.sources.tables import read_table
from flintwork.storage import resolve_output_path

EXPORT_SCHEMA = StructType(
    [
        StructField("name", StringType()),
        StructField("age", LongType()),
        StructField("height", LongType()),
        StructField("note", StringType()),
    ]
)


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    csv_folder: str | None = None,
    preview_rows: int = 5,
    large_files: bool = False,
) -> DataFrame:
    """Print a preview and return all CSV records as string columns."""
    records = _read_records(spark, data_dir, csv_folder, large_files).drop(
        "well_formed"
    )
    if preview_rows:
        records.show(preview_rows)
    return records


def csv_adults_overwrite(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
    older_than: int = 21,
    large_files: bool = False,
) -> DataFrame:
    """Overwrite the adults table with the name and age of everyone whose age exceeds ``older_than``."""
    adults = _filter_adults(
        _read_records(spark, data_dir, csv_folder, large_files), older_than
    ).select("name", "age")
    return overwrite_parquet(adults, resolve_output_path(spark, output, "adults"))


def csv_adults_by_city(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
    older_than: int = 21,
    large_files: bool = False,
) -> DataFrame:
    """Write the count and mean height of adults per city.

    Each record counts once per ``cities`` row with the same name. Both sides are pre-aggregated and their
    counts multiplied to avoid row explosion in the join.
    """
    height = parse_integer("height")
    stats_by_name = (
        _filter_adults(
            _read_records(spark, data_dir, csv_folder, large_files), older_than
        )
        .groupBy("name")
        .agg(
            count("*").alias("n"),
            count(height).alias("n_heights"),
            F.sum(to_wide_decimal(height)).alias("heights"),
        )
    )
    name_city_counts = (
        read_table(spark, data_dir, "cities").groupBy("name", "city").count()
    )

    def weighted_sum(column: str) -> Column:
        return F.sum(col(column) * col("count"))

    report = (
        lookup_join(name_city_counts, stats_by_name, ["name"])
        .groupBy("city")
        .agg(
            weighted_sum("n").alias("n_adults"),
            try_divide(
                weighted_sum("heights").cast("double"), weighted_sum("n_heights")
            ).alias("mean_height"),
        )
    )
    return overwrite_parquet(
        report, resolve_output_path(spark, output, "adults-by-city")
    )


def csv_typed_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
    large_files: bool = False,
) -> DataFrame:
    """Load the exports into a typed table, quarantine schema violations, and return record counts per file.

    Overwrites ``loaded`` and ``quarantine`` under ``output``. Counts are computed from the written data.
    """
    output = resolve_output_path(spark, output, "typed-load")
    files = (
        read_table(spark, data_dir, "csv_files")
        if csv_folder is None
        else list_csv_folder(spark, csv_folder)
    )
    valid, invalid = split_by_schema(
        materialize_if_large(_read_records(spark, data_dir, csv_folder, large_files)),
        EXPORT_SCHEMA,
    )
    loaded = overwrite_parquet(valid, f"{output}/loaded")
    rejected = overwrite_parquet(invalid, f"{output}/quarantine")

    was_loaded = col("was_loaded")
    return (
        loaded.select("file_name", lit(True).alias("was_loaded"))
        .unionByName(rejected.select("file_name", lit(False).alias("was_loaded")))
        .unionByName(files.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count(was_loaded).alias("n_records"),
            count_if(was_loaded).alias("n_loaded"),
            count_if(~was_loaded).alias("n_rejected"),
        )
    )


def _read_records(
    spark: SparkSession, data_dir: str, csv_folder: str | None, large_files: bool
) -> DataFrame:
    if csv_folder is not None:
        reader = read_large_csv_files if large_files else read_csv_folder
        return reader(spark, csv_folder, EXPORT_SCHEMA.names)
    return parse_csv_files(
        repartition_if_small(read_table(spark, data_dir, "csv_files")),
        EXPORT_SCHEMA.names,
    )


def _filter_adults(records: DataFrame, older_than: int) -> DataFrame:
    """Keep records whose age exceeds ``older_than``. Non-integer ages parse as null and are filtered out."""
    return records.withColumn("age", parse_integer("age")).filter(
        col("age") > older_than
    )
