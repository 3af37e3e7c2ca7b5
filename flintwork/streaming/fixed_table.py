"""A static lookup table for streaming jobs, partitioned so each batch reads only the buckets it needs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from flintwork.session import get_shuffle_partitions
from flintwork.storage import resolve_output_path

BUCKET_COLUMN = "key_bucket"


class BucketedLookupTable:
    """A lookup table written once to shared storage, partitioned by the hash bucket of the join key ``key``.

    The bucket count equals the number of shuffle partitions, which is sized to the data.
    """

    def __init__(self, rows: DataFrame, key: str):
        spark, self.key = rows.sparkSession, key
        key_hash = F.hash(col(key).cast(rows.schema[key].dataType))
        self._bucket = pmod(key_hash, lit(get_shuffle_partitions(spark))).alias(
            BUCKET_COLUMN
        )
        bucketed_df = rows.select("*", self._bucket)
        path = resolve_output_path(spark, None, "fixed-table")
        bucketed_df.hint("rebalance", BUCKET_COLUMN).write.partitionBy(
            BUCKET_COLUMN
        ).parquet(path)
        self._rows = spark.read.schema(bucketed_df.schema).parquet(path)

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``batch_df``, using partition pruning to skip other buckets."""
        buckets = [
            bucket for (bucket,) in batch_df.select(self._bucket).distinct().collect()
        ]
        candidates_df = self._rows.filter(col(BUCKET_COLUMN).isin(buckets)).drop(
            BUCKET_COLUMN
        )
        return candidates_df.join(
            batch_df.select(self.key).distinct(), self.key, "left_semi"
        )
