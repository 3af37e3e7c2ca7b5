"""Helpers for comparing a job's result with independently computed expected rows."""

import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flintwork.sources.tables import SCHEMAS

FILES_PER_TABLE = 3
DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
    "DECIMAL(38,0)": "decimal(38,0)",
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
):
    """Apply a column function to ``values`` and return the results in input order."""
    df = (
        make_dataframe(spark, enumerate(values), f"i bigint, value {data_type}")
        .repartition(1)
        .sortWithinPartitions("i")
    )
    return [result for (result,) in df.select(function(col("value"))).collect()]


def many(strategy: st.SearchStrategy, count: int = 60) -> st.SearchStrategy:
    return st.lists(strategy, min_size=count, max_size=count)


def text_strategy(
    fragments: Sequence[str], max_fragments: int = 10
) -> st.SearchStrategy:
    return st.lists(st.sampled_from(fragments), max_size=max_fragments).map("".join)


def largest_partition_share(df: DataFrame) -> float:
    sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each list of rows as the named input table, split round-robin across several Parquet files."""
    for name, rows in tables.items():
        table_path = folder / f"{name}.parquet"
        table_path.mkdir(parents=True)
        for part in range(FILES_PER_TABLE):
            pq.write_table(
                make_arrow_table(rows[part::FILES_PER_TABLE], SCHEMAS[name]),
                table_path / f"{part}.parquet",
            )
    return str(folder)


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of an input table without Spark."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows_equal(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that the rows match, including duplicates and ignoring order. Doubles are compared with a tolerance."""
    if isinstance(actual, DataFrame):
        actual = zip(*[column.to_pylist() for column in actual.toArrow().columns])
    actual, expected = sorted(map(tuple, actual), key=_sort_key), sorted(
        map(tuple, expected), key=_sort_key
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match DuckDB's result for ``sql`` over the same tables."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
        expected = connection.sql(sql)
        types = [DUCKDB_TO_SPARK_TYPES[str(data_type)] for data_type in expected.types]
        assert result_df.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(result_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    floats = [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
    return [
        repr(value)
        for value in row
        if not isinstance(value, float) or math.isnan(value)
    ], floats


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            found != found and wanted != wanted
        )
    return found == wanted
