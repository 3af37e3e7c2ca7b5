"""A sort-merge range join that matches keys to their prefixes, using only built-in Spark functions.

Keys that share a prefix form a contiguous interval in sort order, and any two such intervals are either nested or
disjoint. A sweep line over the sorted keys and interval endpoints therefore needs only a stack: an interval start
pushes its prefix, an interval end pops it, and the stack at each key holds its matching prefixes. This costs one
sort regardless of the number of prefixes, and needs no broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    inline,
    last,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from flintwork.operators.skew import HeavyKeys
from flintwork.sizing import materialize_if_large

# Tie-break order for events with the same sort key.
PUSH, LOOK, POP = 0, 1, 2
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key that starts with the prefix.
MAX_KEY_SENTINEL = b"\xff"


def with_active_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``row`` of ``df`` with a ``stack`` of its matching prefixes' values, shortest prefix first.

    ``df`` has ``group``, a string ``key`` and a struct ``row``. ``prefixes`` has ``group``, a string ``key`` that is
    unique within the group, and a non-null ``value``. A prefix matches only within its own group. The sweep is
    partitioned by group; skewed groups are salted, with their prefixes replicated to every salt bucket.
    """
    sort_key = col("key").cast("binary")
    endpoints = array(
        struct(sort_key.alias("place"), lit(PUSH).alias("event")),
        struct(
            concat(sort_key, lit(MAX_KEY_SENTINEL)).alias("place"),
            lit(POP).alias("event"),
        ),
    )
    is_push = col("event") == PUSH
    stack_depth = F.sum(when(is_push, 1).otherwise(-1)).over(
        _cumulative_window("group")
    )
    # Each endpoint updates one stack slot: a push sets it and a pop clears it.
    slot_update = struct(when(is_push, col("value")).alias("value")).alias("written")
    events = prefixes.select("group", "value", inline(endpoints))
    events = materialize_if_large(
        events.select(
            "group",
            "place",
            "event",
            (stack_depth - is_push.cast("int")).alias("slot"),
            slot_update,
        )
    )
    max_depth = (events.agg(F.max("slot")).first()[0] or 0) + 1

    heavy_keys = HeavyKeys.count(df, ["group"])
    lookups = df.select(
        "group", sort_key.alias("place"), lit(LOOK).alias("event"), "row"
    )
    lookups = heavy_keys.scatter(
        lookups, ["group"], by=xxhash64("row", spark_partition_id())
    )
    all_events = lookups.unionByName(
        heavy_keys.replicate(events, ["group"]), allowMissingColumns=True
    )
    window = _cumulative_window(*heavy_keys.join_keys(["group"]))
    slots = [
        last(when(col("slot") == slot, col("written")), True).over(window).value
        for slot in range(max_depth)
    ]
    with_slots = all_events.select("event", "row", array(*slots).alias("slots"))
    return with_slots.filter(col("event") == LOOK).select(
        "row", array_compact("slots").alias("stack")
    )


def _cumulative_window(*partition_cols: str):
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("place", "event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
