"""Helpers for matching documents to labels and selecting a holdout fold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from flintwork.storage import materialize


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``get_valid_labels`` rows for ``docs_df``, capped at ``max_examples`` to bound the broadcast size.

    Rows are sampled by a hash of the id, so the result does not depend on the tables' storage layout.
    """
    matched_df = materialize(
        get_valid_labels(labels_df).join(
            docs_df.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    )
    # Prefilter to the lowest hashes, with a wide margin; otherwise every partition sends its top N to a single task.
    approx_rank = F.abs(xxhash64("doc_id") / float(2**63)) * matched_df.count()
    return (
        matched_df.filter(approx_rank <= 1.2 * max_examples + 100)
        .orderBy(approx_rank, "doc_id")
        .limit(max_examples)
    )


def get_valid_labels(labels_df: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping null ids, labels other than 0 and 1, and ids that have both."""
    valid_df = labels_df.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    ranges_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("low"), F.max("label").alias("high")
    )
    return ranges_df.filter(col("low") == col("high")).select(
        "doc_id", col("low").cast("int").alias("label")
    )
