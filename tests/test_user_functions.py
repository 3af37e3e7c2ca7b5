import math
import operator

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from flintwork.operators.user_functions import (
    filter_rows,
    flat_map,
    map_values,
    reduce_all,
    reduce_by_key,
    reduce_within_partitions,
)
from flintwork.plans import user_code
from tests.support import assert_rows_equal, make_dataframe

MAX_LONG = 2**63 - 1


def test_nullable_bigints_preserve_precision(spark):
    df = make_dataframe(
        spark, [(MAX_LONG,), (None,), (MAX_LONG - 1,)], "value bigint"
    ).coalesce(1)
    mapped_df = map_values(df, repr, ["value"], "text string")
    assert_rows_equal(
        mapped_df,
        [(MAX_LONG, str(MAX_LONG)), (None, "None"), (MAX_LONG - 1, str(MAX_LONG - 1))],
    )
    assert_rows_equal(
        filter_rows(df, lambda value: value and value % 2, ["value"]), [(MAX_LONG,)]
    )


def test_chained_filters_are_evaluated_in_order(spark):
    nonzero_df = filter_rows(spark.range(5), lambda value: value != 0, ["id"])
    assert_rows_equal(
        filter_rows(nonzero_df, lambda value: 4 % value == 0, ["id"]),
        [(1,), (2,), (4,)],
    )


def test_flat_map_emits_zero_or_more_rows_per_input(spark):
    df = make_dataframe(
        spark, [("none", 0), ("many", 25), (None, 1)], "name string, n int"
    )
    flattened_df = flat_map(df, range, ["n"], "i int", keep=["name"], batch_size=10)
    assert_rows_equal(flattened_df, [*[("many", i) for i in range(25)], (None, 0)])


@pytest.mark.parametrize(
    "kind, keys",
    [
        ("double", [None, math.nan, 1.5]),
        ("string", [None, "", "a"]),
        ("array<int>", [None, [], [1, None]]),
    ],
)
def test_reduce_by_key_matches_spark_grouping_semantics(spark, kind, keys):
    df = make_dataframe(
        spark, [(key, n) for n in range(1, 21) for key in keys], f"key {kind}, n bigint"
    )
    assert_rows_equal(
        reduce_by_key(df, operator.mul, ["key"], ["n"]),
        [(key, math.factorial(20)) for key in keys],
    )


def test_skewed_key_reduces_to_one_row_per_partition(spark):
    df = spark.range(0, 100_000, 1, 4).withColumn("key", lit("heavy"))
    assert reduce_within_partitions(df, operator.add, ["key"], ["id"]).count() == 4


def test_reduce_all_with_tree_reduction(spark, as_if_large):
    assert_rows_equal(
        reduce_all(spark.range(0, 1000, 1, 16), operator.add, ["id"]),
        [(sum(range(1000)),)],
    )
    assert_rows_equal(reduce_all(spark.range(0), operator.add, ["id"]), [])


def test_task_retry_does_not_double_count(spark):
    def flaky_add(left, right):
        if right == 500 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return left + right

    df = spark.range(0, 1000, 1, 3).withColumn("key", col("id") % 2)
    expected = [(key, sum(range(key, 1000, 2))) for key in (0, 1)]
    assert_rows_equal(reduce_by_key(df, flaky_add, ["key"], ["id"]), expected)


def test_jobs_accept_custom_functions(spark, awkward_dir):
    filtered_df = user_code.user_map_filter(
        spark, awkward_dir, hex, lambda _, text: len(text) == 3, "hex string"
    )
    assert_rows_equal(filtered_df, [(0, "0x0"), (7, "0x7")])
    assert_rows_equal(
        user_code.user_reduce_global(spark, awkward_dir, max), [(1_000_000_006, 13)]
    )
