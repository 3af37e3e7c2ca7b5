"""Size limit for Arrow batches sent to Python workers."""

from pyspark.sql import SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, unless a limit is already configured.

    Full documents fill Spark's default 64 MB batches, and each task holds several copies off-heap. The setting must
    remain in place because DataFrames read it lazily, at execution time. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)
