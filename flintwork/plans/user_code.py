"""Jobs that run user-defined Python functions over large tables. Each provides a default function."""

import re
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, lit, pmod, zeroifnull

from flintwork.operators.user_functions import (
    filter_rows,
    flat_map,
    map_values,
    reduce_all,
    reduce_by_key,
)
from flintwork.sizing import repartition_if_small
from flintwork.sources.tables import read_table

CHECKSUM_MODULUS = 1_000_000_007
SOURCES_KEPT = 3
TOKEN = re.compile("[^ ]+")

SourceSummary = tuple[int, list[str]]


def digit_sum(value: int) -> int:
    return sum(map(int, str(abs(value))))


def is_multiple(value: int, divisor: int) -> bool:
    return divisor > 0 and value % divisor == 0


def locate_tokens(line: str | None) -> Iterator[tuple[int, str, int]]:
    """Yield ``(index, token, offset)`` for each space-delimited token. Offsets are in code points."""
    for index, match in enumerate(TOKEN.finditer(line or "")):
        yield index, match.group(), match.start()


def multiply_modulo(left: int, right: int) -> int:
    return left * right % CHECKSUM_MODULUS


def merge_sources(left: SourceSummary, right: SourceSummary) -> SourceSummary:
    """Sum two counts and keep the ``SOURCES_KEPT`` smallest distinct sources across both summaries."""
    return left[0] + right[0], sorted({*left[1], *right[1]})[:SOURCES_KEPT]


def user_map_filter(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[int], int] = digit_sum,
    predicate: Callable[[int, int], bool] = is_multiple,
    column: str = "digit_sum int",
) -> DataFrame:
    """Apply ``function`` to each number, then filter. By default, keep numbers divisible by their digit sum.

    ``column`` gives the name and type of the function's result. ``predicate`` receives the number and that result.
    """
    numbers_df = read_table(spark, data_dir, "numbers").filter(col("value").isNotNull())
    mapped_df = map_values(
        repartition_if_small(numbers_df), function, ["value"], column
    )
    return filter_rows(mapped_df, predicate, mapped_df.columns)


def user_flat_map(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[str | None], Iterable] = locate_tokens,
    columns: str = "pos int, token string, char_offset int",
) -> DataFrame:
    """Flat-map each line to zero or more rows. By default, emit its tokens with their offsets."""
    lines_df = repartition_if_small(read_table(spark, data_dir, "stream_lines"))
    return flat_map(lines_df, function, ["value"], columns, ["line_id"])


def user_reduce_global(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[int, int], int] = multiply_modulo,
) -> DataFrame:
    """Reduce all numbers to a single value. By default, compute an order-independent checksum.

    Numbers are first mapped to non-zero residues of the prime modulus, so the product is never zero.
    """
    residues_df = (
        read_table(spark, data_dir, "numbers")
        .filter(col("value").isNotNull())
        .select(
            (pmod("value", lit(CHECKSUM_MODULUS - 1)) + 1).alias("checksum"),
            lit(1).cast("bigint").alias("n"),
        )
    )
    reduced_df = reduce_all(
        residues_df, lambda a, b: (function(a[0], b[0]), a[1] + b[1]), ["checksum", "n"]
    )
    return reduced_df.agg(
        F.max("checksum").alias("checksum"), zeroifnull(F.max("n")).alias("n_values")
    )


def user_reduce_by_key(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[SourceSummary, SourceSummary], SourceSummary] = merge_sources,
) -> DataFrame:
    """Reduce edges by destination. By default, return the edge count and the three smallest distinct sources."""
    edges_df = (
        read_table(spark, data_dir, "edges")
        .filter(col("src").isNotNull())
        .select(
            "dst", lit(1).cast("bigint").alias("n_edges"), array("src").alias("sources")
        )
    )
    reduced_df = reduce_by_key(
        repartition_if_small(edges_df), function, ["dst"], ["n_edges", "sources"]
    )
    return reduced_df.select(
        "dst", "n_edges", concat_ws(",", "sources").alias("first_sources")
    )
