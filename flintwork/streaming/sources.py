"""Streaming sources for text lines (in a ``value`` column) and Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from flintwork.functions.clock import timestamp_to_ntz
from flintwork.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS, MAX_FILES_PER_BATCH


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from text files already in ``path`` or moved there later. Each file is read only once."""
    return _build_stream_reader(spark, files_per_batch).text(path)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the ``schema`` columns from existing and new Parquet files in ``path``. Each file is read only once."""
    return _build_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream UTF-8 lines from a TCP socket, with each line's UTC arrival time in ``arrived_at``.

    The source uses a single connection and cannot be replayed after a failure, so it is only suitable for
    testing. Use a file source in production.
    """
    lines_df = (
        spark.readStream.format("socket")
        .options(host=host, port=port, includeTimestamp=True)
        .load()
    )
    return lines_df.select(
        "value", timestamp_to_ntz(col("timestamp")).alias("arrived_at")
    )


def with_arrival_time(
    stream_df: DataFrame, output_column: str = "arrived_at"
) -> DataFrame:
    """Add a column with the batch's processing time in UTC. A retried batch keeps its original timestamp."""
    return stream_df.withColumn(output_column, timestamp_to_ntz(current_timestamp()))


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a file stream reader. If ``files_per_batch`` is ``None``, each batch reads all pending files."""
    reader = spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS)
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
