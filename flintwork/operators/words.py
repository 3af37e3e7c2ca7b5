"""Tokenization and word counts for text lines, shared by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    xxhash64,
)

from flintwork.functions.text import split_words

SKETCH_PRECISION = 14


def words(lines: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Explode each line's ``value`` into one row per ``word``, after the ``keep`` columns. Null lines are dropped."""
    return lines.select(*keep, explode(split_words("value")).alias("word"))


def count_words(lines: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each word per group, as column ``n``.

    Counts are aggregated map-side, so even a frequent word shuffles only one row per task.
    """
    return words(lines, group_by).groupBy(*group_by, "word").agg(count("*").alias("n"))


def estimate_vocabulary(
    lines: DataFrame, group_by: Sequence[str], precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Compute the exact word count ``n_words`` and a HyperLogLog ``distinct_estimate`` for each group.

    The sketch has ``2 ** precision`` registers; the default has a standard error of 0.8%. Words are hashed
    first because Spark's sketch skips empty strings, which count as words here.
    """
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("word"), precision))
    return (
        words(lines, group_by)
        .groupBy(*group_by)
        .agg(count("*").alias("n_words"), estimate.alias("distinct_estimate"))
    )
