"""Row numbering and ordered concatenation that scale to heavily skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    collect_set,
    concat_ws,
    lit,
    named_struct,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from flintwork.operators.skew import HeavyKeys
from flintwork.session import get_shuffle_partitions
from flintwork.storage import materialize

# Each block of text fragments spans 2 ** BLOCK_BITS positions.
BLOCK_BITS = 10


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int = 20
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with a zero-based row number in a leading ``place`` column.

    Each task keeps only its local top rows, which avoids a global sort.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by)) - 1
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group. See ``with_offset``."""
    return with_offset(df, group_by, order_by, lit(1), output_col)


def with_offset(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive running sum of ``weight`` within each group as ``output_col``.

    ``group_by`` and ``order_by`` together must form a unique, non-null key. If any group is too large for
    one task, the keys are range-partitioned. Each range is summed independently, then offset by the total
    of the preceding ranges. A group has at most one range per partition.
    """
    if not HeavyKeys.find(df, group_by):
        return df.withColumn(
            output_col, _exclusive_running_sum(weight, group_by, order_by)
        )

    keys = [*group_by, *order_by]
    weight_col = col("_weight")
    weights = materialize(df.select(*keys, weight.alias("_weight")))
    # Range boundaries are sampled, so materialize the ranges to give both downstream branches the same ones.
    partitioned = weights.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys
    )
    ranges = materialize(partitioned.withColumn("_range", spark_partition_id()))
    range_starts = (
        ranges.groupBy(*group_by, "_range")
        .agg(F.sum(weight_col).alias("_weight"))
        .select(
            *group_by,
            "_range",
            _exclusive_running_sum(weight_col, group_by, ["_range"]).alias("_start")
        )
    )
    offset = col("_start") + _exclusive_running_sum(
        weight_col, [*group_by, "_range"], order_by
    )
    offsets = ranges.join(range_starts, [*group_by, "_range"]).select(
        *keys, offset.alias(output_col)
    )
    return df.join(offsets, keys).select(*df.columns, output_col)


def concat_in_order(
    df: DataFrame,
    group_by: Sequence[str],
    position: str,
    fragment: Column | str,
    separator: str = "",
) -> DataFrame:
    """Concatenate each group's text fragments, ordered by the integer column ``position``.

    Returns the grouping keys, ``text``, ``n_pieces`` and ``n_missing`` (the number of positions from 0 to
    the maximum that have no fragment). Duplicate (position, fragment) pairs count once. A null fragment is
    counted but adds no text, and a row with a null position only ensures that its group is in the output.

    Fragments are first concatenated within blocks of adjacent positions, which distributes the sorting and
    deduplication of a long text across tasks. The final aggregation only concatenates completed blocks, so
    its memory use is bounded by the text it returns.
    """
    return concat_text_blocks(
        build_text_blocks(df, group_by, position, fragment, separator),
        group_by,
        separator,
    )


def build_text_blocks(
    df: DataFrame,
    group_by: Sequence[str],
    position: str,
    fragment: Column | str,
    separator: str = "",
) -> DataFrame:
    """Concatenate fragments within each block, as the first stage of ``concat_in_order``.

    Supports streaming DataFrames. Rows with a null position are assigned to ``block`` 0.
    """
    entry = when(
        col(position).isNotNull(),
        named_struct(lit("at"), position, lit("text"), fragment),
    )
    return (
        df.groupBy(
            *group_by, zeroifnull(shiftright(position, BLOCK_BITS)).alias("block")
        )
        .agg(
            sort_array(collect_set(entry)).alias("_pieces"),
            F.max(position).alias("last"),
        )
        .withColumns(
            {
                "text": _concat_pieces(col("_pieces"), separator),
                "n_pieces": size("_pieces"),
            }
        )
        .drop("_pieces")
    )


def concat_text_blocks(
    blocks: DataFrame, group_by: Sequence[str], separator: str = ""
) -> DataFrame:
    """Concatenate each group's blocks in order, as the final stage of ``concat_in_order``."""
    sorted_blocks = sort_array(collect_list(struct("block", "text")))
    n_nonnegative = F.sum(when(col("last") >= 0, col("n_pieces")))
    return blocks.groupBy(*group_by).agg(
        concat_ws(separator, sorted_blocks["text"]).alias("text"),
        F.sum("n_pieces").alias("n_pieces"),
        zeroifnull(F.max("last") - n_nonnegative + 1).alias("n_missing"),
    )


def _concat_pieces(fragments: Column, separator: str) -> Column:
    """Concatenate a block's fragments. Return null if all are null, so the block adds no separator later."""
    return when(
        array_max(fragments["text"]).isNotNull(),
        concat_ws(separator, fragments["text"]),
    )


def _exclusive_running_sum(
    weight: Column, group_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - weight
