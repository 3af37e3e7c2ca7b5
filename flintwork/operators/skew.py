"""Salted joins that keep partitions balanced when join keys are skewed.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, which excludes
a side that was just aggregated on the join key. This module therefore detects heavy keys, by sampling or
counting, and salts them. Salting affects only how rows are partitioned, never the join result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from flintwork.session import get_shuffle_partitions
from flintwork.sizing import is_small, will_broadcast

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
SHARDS_PER_PARTITION = 2
CELLS_PER_SHARD = 4
# Up to this many rows, writing them in a single task is faster than shuffling them.
ROWS_PER_TASK = 100_000
SHARD = "_shard"


@dataclass(frozen=True)
class HeavyKeys:
    """Keys that would overload a shuffle partition, as a map from key hash to number of shards (salt values).

    A key is heavy if it has more than ``1 / (SHARDS_PER_PARTITION * partitions)`` of the rows. The number of
    heavy keys is therefore bounded by the session's partition count, regardless of data size.
    """

    shards: Mapping[int, int]

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> "HeavyKeys":
        """Detect heavy keys by sampling the key columns. Small inputs are treated as having none."""
        if is_small(rows):
            return cls({})
        return cls.count(rows.select(*keys).sample(SAMPLE_FRACTION, seed=1), keys)

    @classmethod
    def count(cls, rows: DataFrame, keys: Sequence[str]) -> "HeavyKeys":
        """Detect heavy keys by counting all ``rows``, which is cheap for low-cardinality keys."""
        counts = rows.groupBy(xxhash64(*keys).alias("hash")).count()
        total_shards = SHARDS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        fraction = col("count") / counts.agg(F.sum("count")).scalar()
        heavy_df = (
            counts.filter(col("count") >= MIN_SAMPLED_ROWS)
            .select((fraction * total_shards).alias("shards"), "hash")
            .filter(col("shards") > 1)
        )
        return cls(
            {
                key: math.ceil(n_shards)
                for n_shards, key in sorted(heavy_df.collect(), reverse=True)
            }
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str], count_col: str, total: int
    ) -> "HeavyKeys":
        """Detect heavy keys from precomputed per-key row counts in ``count_col``, out of ``total`` rows."""
        shard_size = math.ceil(
            total / (SHARDS_PER_PARTITION * get_shuffle_partitions(counts.sparkSession))
        )
        min_rows = round(MIN_SAMPLED_ROWS / SAMPLE_FRACTION)
        heavy_df = counts.filter(col(count_col) > max(shard_size, min_rows)).select(
            count_col, xxhash64(*keys)
        )
        return cls(
            {
                key: math.ceil(n_rows / shard_size)
                for n_rows, key in sorted(heavy_df.collect(), reverse=True)
            }
        )

    def __bool__(self) -> bool:
        return bool(self.shards)

    def join_keys(self, keys: Sequence[str], salt_col: str = SHARD) -> list[str]:
        """Return the keys for joining a salted side to a replicated side."""
        return [*keys, salt_col] if self else list(keys)

    def holds(self, keys: Sequence[str]) -> Column:
        """Return a boolean column that is true for rows with a heavy key."""
        quoted_keys = ", ".join(f"`{key}`" for key in keys)
        return (
            expr(f"xxhash64({quoted_keys}) IN ({self._hashes})") if self else lit(False)
        )

    def scatter(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        salt_col: str = SHARD,
        by: Column | None = None,
    ) -> DataFrame:
        """Salt each row by assigning it to one of its key's shards, based on the integer expression ``by``.

        The default is the row's partition ID. It separates exact duplicates and is stable across task retries,
        but keeps a partition's rows together, which is sufficient when each row has few matches.
        """
        if not self:
            return rows
        salt = pmod(spark_partition_id() if by is None else by, col(salt_col)).cast(
            "int"
        )
        return self._with_shard_count(rows, keys, salt_col).withColumn(salt_col, salt)

    def replicate(
        self, rows: DataFrame, keys: Sequence[str], salt_col: str = SHARD
    ) -> DataFrame:
        """Replicate each row once per shard of its key."""
        if not self:
            return rows
        all_salts = explode(sequence(lit(0), col(salt_col) - 1))
        return self._with_shard_count(rows, keys, salt_col).withColumn(
            salt_col, all_salts
        )

    @property
    def _hashes(self) -> str:
        # Build a SQL string to avoid a JVM call for each of potentially thousands of literals.
        return ", ".join(f"{key}L" for key in self.shards)

    def _with_shard_count(
        self, rows: DataFrame, keys: Sequence[str], name: str
    ) -> DataFrame:
        map_entries = ", ".join(
            f"{key}L, {n_shards}" for key, n_shards in self.shards.items()
        )
        shard_count = expr(
            f"if({name} IN ({self._hashes}), map({map_entries})[{name}], 1)"
        )
        return rows.withColumn(name, xxhash64(*keys)).withColumn(name, shard_count)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    find_heavy: Callable[[], HeavyKeys] | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    A lookup table within Spark's broadcast threshold is broadcast. Otherwise the heavy keys of ``rows`` are
    salted; pass ``find_heavy`` if they can be detected more cheaply than by sampling ``rows``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return replicated rows of the table")
    _require_same_types(rows, lookup, on)
    if is_small(rows) or will_broadcast(lookup):
        return rows.join(lookup, list(on), how)
    heavy = HeavyKeys.find(rows, on) if find_heavy is None else find_heavy()
    return (
        heavy.scatter(rows, on)
        .join(heavy.replicate(lookup, on), heavy.join_keys(on), how)
        .drop(SHARD)
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform an inner equi-join that handles skew on either or both sides, regardless of row order.

    Heavy keys are detected by input plus output row count, since even tiny inputs can cause a join explosion.
    Each heavy key is salted over a two-dimensional grid using a row hash from each side. Exact duplicates,
    which hashing cannot separate, are deduplicated before the join and restored afterwards.
    """
    _require_same_types(left, right, on)
    left_heavy, right_heavy = _plan_salt_grids(left, right, on)
    if not left_heavy:
        return left.join(right, list(on))
    is_heavy = left_heavy.holds(on)
    unsalted_join = left.filter(~is_heavy).join(right.filter(~is_heavy), list(on))

    def dedup_and_salt(df: DataFrame, heavy: HeavyKeys, name: str) -> DataFrame:
        distinct = (
            df.filter(is_heavy)
            .groupBy(*df.columns)
            .agg(F.count("*").alias(f"{name}_copies"))
        )
        return heavy.scatter(distinct, on, name, by=_row_hash(df.columns))

    keys = [*on, "_down", "_across"]
    n_partitions = get_shuffle_partitions(left.sparkSession)
    left_salted = right_heavy.replicate(
        dedup_and_salt(left, left_heavy, "_down"), on, "_across"
    ).repartition(n_partitions, *keys)
    right_salted = left_heavy.replicate(
        dedup_and_salt(right, right_heavy, "_across"), on, "_down"
    ).repartition(n_partitions, *keys)
    n_copies = col("_down_copies") * col("_across_copies")
    salted_join = left_salted.join(right_salted, keys).select(
        *unsalted_join.columns, n_copies.alias("_times")
    )
    return unsalted_join.union(repeat_rows(salted_join, "_times", in_place=1))


def repeat_rows(rows: DataFrame, count_col: str, in_place: int = 1000) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Counts up to ``in_place`` are expanded without a shuffle. Larger counts are split into chunks and shuffled
    first, to spread a row's copies across tasks. ``rows`` is scanned twice, once for each case.
    """
    total = col(count_col)
    offset = col("_done")
    chunk_size = lit(ROWS_PER_TASK)
    chunks = rows.filter(total > in_place).withColumn(
        "_done", explode(sequence(lit(0), total - 1, chunk_size))
    )
    shuffled = chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), _row_hash(chunks.columns)
    )
    sized_chunks = shuffled.withColumn(
        count_col, least(total - offset, chunk_size)
    ).drop("_done")
    copies = explode(array_repeat(lit(True), total.cast("int")))
    return (
        rows.filter(total <= in_place)
        .union(sized_chunks)
        .withColumn("_copy", copies)
        .drop(count_col, "_copy")
    )


def _plan_salt_grids(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> tuple[HeavyKeys, HeavyKeys]:
    """Detect a join's heavy keys and return their shard counts for the left and right sides."""
    key_hash = xxhash64(*on).alias("hash")
    keys_not_null = reduce(and_, (isnotnull(name) for name in on))
    sides = [
        side.filter(keys_not_null).select(key_hash, lit(i).alias("side"))
        for i, side in enumerate((left, right))
    ]
    n_left, n_right = (count_if(col("side") == i).cast("double") for i in range(2))
    stats = sides[0].union(sides[1]).groupBy("hash")
    stats = stats.agg(
        ((n_left + 1) / (n_right + 1)).alias("ratio"),
        (n_left * n_right + n_left + n_right).alias("work"),
    )
    candidates = stats.filter(col("work") > ROWS_PER_TASK)
    fraction = col("work") / stats.agg(F.sum("work")).scalar()
    n_shards = ceil(
        fraction * SHARDS_PER_PARTITION * get_shuffle_partitions(left.sparkSession)
    )
    left_shards, right_shards = {}, {}
    for row in (
        candidates.select("hash", "ratio", n_shards.alias("cells"))
        .filter(col("cells") > 1)
        .collect()
    ):
        # Use several grid cells per partition to smooth out imbalance from hash partitioning.
        n_cells = CELLS_PER_SHARD * row.cells
        left_shards[row.hash] = min(n_cells, math.ceil(math.sqrt(n_cells * row.ratio)))
        right_shards[row.hash] = math.ceil(n_cells / left_shards[row.hash])
    return HeavyKeys(left_shards), HeavyKeys(right_shards)


def _row_hash(columns: Sequence[str]) -> Column:
    """Hash the row after casting it to a string, because not every Spark type is hashable."""
    return xxhash64(struct(*columns).cast("string"))


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``TypeError`` if the join key types differ between the two sides.

    Equal values of different types hash differently and would be assigned to different shards.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"join key {key} is {left_types[key]} on the left but {right_types[key]} on the right"
            )
