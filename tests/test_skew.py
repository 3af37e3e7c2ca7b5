import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, spark_partition_id, when

from flintwork.operators.ordering import BLOCK_BITS, concat_in_order, with_offset
from flintwork.operators.skew import (
    SHARD,
    HeavyKeys,
    lookup_join,
    many_to_many_join,
    repeat_rows,
)
from flintwork.sizing import is_small
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    largest_partition_share,
    get_physical_plan,
    settings,
)

MAX_PARTITION_SHARE = 0.3


def make_skewed_df(spark, heavy_key, num_rows=6400):
    """Build a DataFrame where half the rows are duplicates with the heavy key and the rest have distinct keys."""
    is_light = col("id") % 2 == 1
    key = when(is_light, col("id")).otherwise(heavy_key)
    return spark.range(0, num_rows, 1, 32).select(
        key.alias("key"), is_light.alias("light")
    )


def keys(spark):
    return spark.range(0, 6400, 3).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )


def test_detects_heavy_keys_from_sample(spark):
    assert len(HeavyKeys.find(make_skewed_df(spark, 0, 3_000_000), ["key"]).shards) == 1
    assert not HeavyKeys.find(spark.range(3_000_000), ["id"])


def test_detects_heavy_keys_from_precomputed_counts(spark):
    df = make_skewed_df(spark, 0)
    heavy_keys = HeavyKeys.from_counts(
        df.groupBy("key").count(), ["key"], "count", df.count()
    )
    assert heavy_keys and heavy_keys == HeavyKeys.count(df, ["key"])


def test_small_lookup_table_is_broadcast_without_salting(spark):
    assert is_small(keys(spark)) and not is_small(spark.range(3_000_000).limit(5))
    plan = get_physical_plan(
        lookup_join(make_skewed_df(spark, 0, 3_000_000), keys(spark), ["key"])
    )
    assert "BroadcastHashJoin" in plan and SHARD not in plan


def test_lookup_built_by_joining_small_inputs_is_still_salted(spark):
    lookup_df = keys(spark).join(keys(spark).toDF("key", "again"), "key")
    assert is_small(lookup_df)
    assert SHARD in get_physical_plan(
        lookup_join(make_skewed_df(spark, 0, 3_000_000), lookup_df, ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "heavy_key", [0, 2, None], ids=["matched", "unmatched", "null"]
)
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, how, heavy_key):
    df = make_skewed_df(spark, heavy_key)
    assert_rows_equal(
        lookup_join(df, keys(spark), ["key"], how),
        df.join(keys(spark), "key", how).collect(),
    )


@pytest.mark.parametrize("heavy_key", [0, None])
def test_salted_lookup_balances_partitions(spark, as_if_large, heavy_key):
    df = make_skewed_df(spark, heavy_key)
    assert largest_partition_share(df.join(keys(spark), "key", "left")) > 0.5
    assert (
        largest_partition_share(lookup_join(df, keys(spark), ["key"], "left"))
        < MAX_PARTITION_SHARE
    )


@pytest.mark.parametrize(
    "heavy_keys", [(1, 1), (1, 3)], ids=["same key", "different keys"]
)
def test_many_to_many_join_handles_skew_on_both_sides(spark, as_if_large, heavy_keys):
    left_df = make_skewed_df(spark, heavy_keys[0], 320)
    right_df = make_skewed_df(spark, heavy_keys[1], 320).toDF("key", "other")
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert_rows_equal(joined_df, left_df.join(right_df, "key").collect())
    assert largest_partition_share(joined_df) < MAX_PARTITION_SHARE


def test_rejects_joins_that_are_unsafe_to_salt(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(keys(spark), keys(spark), ["key"], "full")
    with pytest.raises(TypeError, match="bigint"):
        lookup_join(keys(spark), keys(spark).select(col("key").cast("int")), ["key"])


@pytest.mark.parametrize(
    "broadcast_limit", ["-1", "10m"], ids=["shuffled", "broadcastable"]
)
@pytest.mark.parametrize(
    "variants",
    [(2000, 2000), (1, 2000), (1, 1)],
    ids=["distinct", "left copies", "all copies"],
)
def test_heavy_key_in_single_input_partition_is_redistributed(
    spark, broadcast_limit, variants
):
    def make_sorted_df(value_col, cardinality):
        df = spark.range(0, 64_000, 1, 32)
        return df.select(
            greatest("id", lit(1999)).alias("key"),
            (col("id") % cardinality).alias(value_col),
        )

    left_df = make_sorted_df("a", variants[0])
    right_df = make_sorted_df("b", variants[1])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        joined_df = many_to_many_join(left_df, right_df, ["key"])
        agg_exprs = (count("*"), F.sum(F.hash("key", "a", "b")))
        assert_rows_equal(
            joined_df.agg(*agg_exprs),
            left_df.join(right_df, "key").agg(*agg_exprs).collect(),
        )
        assert largest_partition_share(joined_df) < MAX_PARTITION_SHARE


def test_rows_with_low_repeat_counts_stay_in_their_partition(spark):
    df = spark.range(0, 80, 1, 4).select(
        spark_partition_id().alias("was_in"), (col("id") % 5).alias("n")
    )
    assert (
        repeat_rows(df, "n").filter(col("was_in") == spark_partition_id()).count()
        == 160
    )


def test_row_with_high_repeat_count_is_spread_across_partitions(spark, as_if_large):
    counts = [("many", 100_001), ("once", 1), ("portion", 100), ("never", 0)]
    repeated_df = repeat_rows(
        make_dataframe(spark, counts, "name string, n bigint"), "n"
    )
    assert_rows_equal(repeated_df.groupBy("name").count(), counts[:3])
    assert largest_partition_share(repeated_df) < MAX_PARTITION_SHARE


def test_offsets_within_skewed_group(spark, as_if_large):
    df = spark.range(6400).selectExpr(
        "id", "least(id % 9, 4) AS key", "md5(bin(id)) AS at"
    )
    weight = col("id") % 3
    offsets_df = with_offset(df, ["key"], ["at"], weight, "offset")
    expected_df = df.withColumn(
        "offset", F.sum(weight).over(Window.partitionBy("key").orderBy("at")) - weight
    )
    assert_rows_equal(offsets_df, expected_df.collect())
    assert (
        largest_partition_share(offsets_df.filter("offset >= 0")) < MAX_PARTITION_SHARE
    )


def test_concatenation_across_blocks(spark):
    block_size = 2**BLOCK_BITS
    chunks = [
        (9 * block_size, "d"),
        (-1, "a"),
        (0, ""),
        (0, ""),
        (block_size - 1, "b"),
        (block_size, None),
        (2 * block_size, "c"),
    ]
    rows_with_nulls = [(None, 2, None), ("no position", None, "unused")]
    df = make_dataframe(
        spark,
        [*[("x", *chunk) for chunk in chunks], *rows_with_nulls],
        "key string, at bigint, piece string",
    )
    concatenated_df = concat_in_order(df, ["key"], "at", "piece", "|")
    assert_rows_equal(
        concatenated_df,
        [
            ("x", "a||b|c|d", 6, 9 * block_size + 1 - 5),
            (None, "", 1, 2),
            ("no position", "", 0, 0),
        ],
    )
