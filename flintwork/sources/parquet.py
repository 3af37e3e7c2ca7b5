"""Parquet sinks. Each returns a DataFrame over the written files, so downstream steps read the saved data."""

from pyspark.sql import DataFrame


def create_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder. Fails without modifying anything if ``path`` exists."""
    return _write_parquet(df, path, "errorifexists")


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df``, so reruns are idempotent."""
    return _write_parquet(df, path, "overwrite")


def _write_parquet(df: DataFrame, path: str, mode: str) -> DataFrame:
    df.write.parquet(path, mode=mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)
