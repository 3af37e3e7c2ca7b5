"""Column helpers shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from flintwork.functions.evaluation import with_pushdown_barrier


def sanitize_text(column_name: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build a non-null composite key that distinguishes documents even if their ids are null or duplicated."""
    return struct("doc_id", xxhash64(sanitize_text()).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_updated_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and, if ``n_chars`` exists, recompute it for the rows that changed."""
    temp_col = unique_column_name(docs, "new_text")
    updates = {"text": col(temp_col)}
    if "n_chars" in docs.columns:
        length = F.length(temp_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(col(temp_col) != col("text"), length).otherwise(
            col("n_chars")
        )
    return (
        docs.select("*", with_pushdown_barrier(**{temp_col: text}))
        .withColumns(updates)
        .drop(temp_col)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def positions(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan (running totals) of an array with an associative ``combine``.

    Each round doubles the range that an element covers, so the scan is O(n log n). Appending to an array
    inside ``aggregate`` would be O(n^2).
    """

    def scan_step(totals: Column, round_index: Column) -> Column:
        offset = call_function("shiftleft", lit(1), round_index)
        return transform(
            totals,
            lambda x, i: when(i >= offset, combine(totals[i - offset], x)).otherwise(x),
        )

    def get_round_indices(array: Column) -> Column:
        return positions(ceil(log2(greatest(size(array), lit(1)))).cast("int"))

    return let(
        values, lambda array: aggregate(get_round_indices(array), array, scan_step)
    )


def covered_length(intervals: Column) -> Column:
    """Return the length of the union of an array of half-open ``(start, end)`` intervals."""

    def merge_interval(acc: Column, interval: Column) -> Column:
        max_end = greatest(acc.reach, interval.end)
        added_length = max_end - least(greatest(acc.reach, interval.start), max_end)
        return struct((acc.total + added_length).alias("total"), max_end.alias("reach"))

    initial = struct(lit(0).cast("long").alias("total"), lit(0).alias("reach"))
    return aggregate(sort_array(intervals), initial, merge_interval).total


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))
