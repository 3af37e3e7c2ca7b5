"""Read CSV files with a header, from a folder or from a table that holds one whole file per row.

The dialect is RFC 4180: a double-quoted field may contain commas, line breaks and doubled quotes, and a
backslash is not an escape character. Empty lines are skipped and empty fields are null. All readers return
``file_name``, one string column per field, and ``well_formed``, which is false when a record has more or
fewer fields than the header. Missing fields are null and extra fields are dropped.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    get,
    length,
    lit,
    ltrim,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from flintwork.functions.evaluation import with_pushdown_barrier
from flintwork.functions.numbers import parse_integer
from flintwork.functions.text import null_to_empty
from flintwork.sources.literals import from_values

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
RECORD_PATTERN = rf"(?=[^\r\n]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
BYTE_ORDER_MARK = "\ufeff"
MALFORMED_COLUMN = "_malformed"


def read_csv_folder(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a folder of CSV files using ``parse_csv_files``. Each file must fit in a single task's memory."""
    files_df = spark.read.text(path, wholetext=True).select(
        _decoded_file_name(), col("value").alias("content")
    )
    return parse_csv_files(files_df, columns)


def read_large_csv_files(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a folder of CSV files of any size with Spark's built-in reader, which converts quoted CRLF to LF.

    ``columns`` defaults to the header of one file. A file with a different header fails the job.
    """
    csv_options = {
        "header": True,
        "multiLine": True,
        "escape": '"',
        "enforceSchema": False,
    }
    columns = columns or spark.read.csv(path, **csv_options).columns
    schema = StructType(
        [StructField(name, StringType()) for name in [*columns, MALFORMED_COLUMN]]
    )
    records_df = spark.read.csv(
        path, schema, columnNameOfCorruptRecord=MALFORMED_COLUMN, **csv_options
    )
    # Spark disallows scans that read only the corrupt record column, so reference a data column too.
    well_formed = concat(
        MALFORMED_COLUMN, null_to_empty(_escaped_column(columns[0]))
    ).isNull()
    return records_df.select(
        _decoded_file_name(),
        *map(_escaped_column, columns),
        well_formed.alias("well_formed"),
    )


def list_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of every file Spark lists in a folder, including files with no records."""
    file_names = [
        unquote(uri.rpartition("/")[2]) for uri in spark.read.text(path).inputFiles()
    ]
    return from_values(spark, file_names, "file_name")


def parse_csv_files(
    files_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse a DataFrame of ``file_name`` and ``content`` into CSV records, without a shuffle.

    ``columns`` are resolved by name against each file's header. They default to the header of one file.
    """
    content = ltrim("content", lit(BYTE_ORDER_MARK))
    with_header_df = files_df.select(
        "file_name",
        content.alias("_content"),
        _fields(regexp_extract(content, RECORD_PATTERN, 0)).alias("_header"),
    ).withColumn("_header", transform("_header", _unquote))
    if columns is None:
        header_row = (
            with_header_df.filter(get("_header", 0).isNotNull())
            .select("_header")
            .first()
        )
        columns = [name for name in header_row["_header"] if name] if header_row else []

    column_indices = array(
        *[array_position("_header", name).cast("int") - 1 for name in columns]
    )
    records_df = with_header_df.select(
        "file_name",
        "_content",
        column_indices.alias("_places"),
        size("_header").alias("_width"),
    ).select(
        "*",
        posexplode(regexp_extract_all("_content", lit(RECORD_PATTERN), 0)).alias(
            "_number", "_record"
        ),
    )
    parsed_df = records_df.filter(col("_number") > 0).select(
        "*", with_pushdown_barrier(_fields=_fields(col("_record")))
    )
    return parsed_df.select(
        "file_name",
        *[
            _unquote(get("_fields", col("_places")[i])).alias(name)
            for i, name in enumerate(columns)
        ],
        (size("_fields") == col("_width")).alias("well_formed"),
    )


def split_by_schema(
    records_df: DataFrame, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Split records into valid rows, cast to ``schema``, and invalid rows, left as strings.

    A record is valid if it is well formed and each field is null or can be cast to its declared type.
    """
    typed_cols = {field.name: _try_cast_field(field) for field in schema}
    cast_checks = [
        _escaped_column(name).isNull() | value.isNotNull()
        for name, value in typed_cols.items()
    ]
    is_valid = reduce(and_, cast_checks, col("well_formed"))
    return records_df.filter(is_valid).withColumns(typed_cols).drop(
        "well_formed"
    ), records_df.filter(~is_valid)


def _decoded_file_name() -> Column:
    """Decode Spark's URI-encoded file name, preserving plus signs, which do not encode spaces in a URI."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
        "file_name"
    )


def _escaped_column(name: str) -> Column:
    """Reference a column by its quoted name, so Spark does not parse dots or backticks in headers as syntax."""
    return col("`" + name.replace("`", "``") + "`")


def _try_cast_field(field: StructField) -> Column:
    raw_col = _escaped_column(field.name)
    return (
        parse_integer(raw_col) if isinstance(field.dataType, IntegralType) else raw_col
    ).try_cast(field.dataType)


def _fields(record: Column) -> Column:
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
