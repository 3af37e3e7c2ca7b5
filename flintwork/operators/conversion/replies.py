"""Reassemble chunked model replies and extract their code."""

import ast
import warnings

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    left,
    length,
    lit,
    regexp_replace,
    right,
    substring_index,
    when,
)

from flintwork.functions.text import OPTIONAL_WHITESPACE, strip, substring_after
from flintwork.operators.ordering import concat_in_order
from flintwork.operators.user_functions import map_values

# Tags the model is instructed to wrap its code in, and code fences it may add unprompted.
BLOCK_START, BLOCK_END = "<code>", "</code>"
FENCES = ("```", "'''")
FENCE_LANGUAGE = "python"

FENCE_LENGTH = 3
OPENING_FENCE = rf"\A(?:{'|'.join(FENCES)}){OPTIONAL_WHITESPACE}{FENCE_LANGUAGE}"
FORMAT_FLAGS = ("has_block", "opening_fence", "closing_fence")


def extract_code_chunks(replies: DataFrame) -> DataFrame:
    """Return ``request_id``, ``seq`` and ``content`` for code replies, without deduplicating."""
    return replies.filter(col("stage") == "code").select("request_id", "seq", "content")


def reassemble_replies(replies: DataFrame) -> DataFrame:
    """Concatenate each request's code chunks into ``reply``, with ``n_chunks`` and ``n_missing`` counts."""
    assembled = concat_in_order(
        extract_code_chunks(replies), ["request_id"], "seq", "content"
    )
    return assembled.withColumnsRenamed({"text": "reply", "n_pieces": "n_chunks"})


def with_clean_code(df: DataFrame, input_col: str) -> DataFrame:
    """Add ``code`` extracted from ``input_col``, and the ``FORMAT_FLAGS`` that record which markup was removed.

    Uses the first tagged block, falling back to the whole text. An opening fence is removed only if it specifies
    the language. A trailing fence is always removed, regardless of what it closes.
    """
    after_tag = col("_rest")
    block = col("_block")
    after_fence = col("_opened")
    has_block, _, closing_fence = map(col, FORMAT_FLAGS)
    extracted = when(has_block, substring_index(after_tag, BLOCK_END, 1)).otherwise(
        col(input_col)
    )
    unfenced = when(
        closing_fence, left(after_fence, length(after_fence) - FENCE_LENGTH)
    ).otherwise(after_fence)
    return (
        df.withColumn("_rest", substring_after(col(input_col), BLOCK_START))
        .withColumn("has_block", coalesce(after_tag.contains(BLOCK_END), lit(False)))
        .withColumn("_block", strip(extracted))
        .withColumn("_opened", regexp_replace(block, OPENING_FENCE, ""))
        .withColumn("opening_fence", after_fence != block)
        .withColumn(
            "closing_fence", right(after_fence, lit(FENCE_LENGTH)).isin(*FENCES)
        )
        .withColumn("code", strip(unfenced))
        .drop("_rest", "_block", "_opened")
    )


def summarize_formats(cleaned_replies: DataFrame) -> DataFrame:
    """Return the reply count, empty-code count and mean code length for each combination of ``FORMAT_FLAGS``."""
    return cleaned_replies.groupBy(*FORMAT_FLAGS).agg(
        count("*").alias("n_replies"),
        count_if(col("code") == "").alias("n_empty"),
        avg(length("code")).alias("mean_length"),
    )


def with_syntax_check(df: DataFrame) -> DataFrame:
    """Check the Python syntax of ``code``, adding ``valid`` and the first ``error`` and ``error_line``, if any.

    The code is parsed with the executors' Python version and is never executed.
    """
    checked = map_values(
        df,
        _first_syntax_error,
        ["code"],
        "_problem struct<error_line: int, error: string>",
    )
    return checked.select(
        *df.columns, col("_problem").isNull().alias("valid"), "_problem.*"
    )


def _first_syntax_error(code: str | None) -> tuple[int | None, str] | None:
    try:
        with warnings.catch_warnings(action="ignore"):
            ast.parse(code or "")
    except SyntaxError as error:
        return error.lineno, error.msg
    except (RecursionError, MemoryError):
        return None, "too deeply nested to parse"
    return None
