"""Create small DataFrames from Python values.

The values are passed to Spark as Arrow tables and embedded in the query plan. Spark therefore knows their
size, broadcasts them automatically in joins, and reads them without starting a Python worker.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession


def from_rows(
    spark: SparkSession, rows: Iterable[Row | Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from Rows or mappings. Column order follows the first row, and types are inferred."""
    records = [row.asDict() if isinstance(row, Row) else dict(row) for row in rows]
    if not records or any(record.keys() != records[0].keys() for record in records):
        raise ValueError("expected at least one row, and the same names in every row")
    return spark.createDataFrame(pa.Table.from_pylist(records))


def from_tuples(
    spark: SparkSession, tuples: Iterable[Sequence[Any]], column_names: Sequence[str]
) -> DataFrame:
    """Create a DataFrame from tuples and column names. Types are inferred."""
    return from_rows(
        spark, (dict(zip(column_names, values, strict=True)) for values in tuples)
    )


def from_values(
    spark: SparkSession, values: Iterable[Any], column_name: str = "value"
) -> DataFrame:
    """Create a single-column DataFrame from an iterable of values."""
    return spark.createDataFrame(pa.table({column_name: list(values)}))


def fetch_values(df: DataFrame, column_name: str = "value") -> Iterator[Any]:
    """Iterate over a column's values on the driver, lazily fetching one partition at a time."""
    return (value for (value,) in df.select(column_name).toLocalIterator())


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema).limit(0)
