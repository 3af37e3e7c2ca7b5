"""Near-duplicate detection using 64-bit SimHash fingerprints and pivot-based filtering.

A distance table holds each fingerprint's Hamming distance to a fixed set of reference fingerprints (pivots). By the
triangle inequality, the largest difference between two fingerprints' pivot distances is a lower bound on their
distance. Pairs whose bound exceeds the threshold are pruned, and only the remaining candidates are checked exactly.

A single table over the whole corpus would still take quadratic time, so each task builds tables for small buckets.
A bucket holds the fingerprints that match on a bit mask. An oversized bucket is split by dividing its unmasked bits
into ``max_distance + 1`` bands and bucketing on each band. Near duplicates match in at least one band, so no edge is
lost. Identical fingerprints are deduplicated before the search, and nothing is sampled or capped.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    isnotnull,
    isnull,
    lit,
    min_by,
    sequence,
    struct,
    transform,
)

from flintwork.llm.batching import limit_arrow_batch_size
from flintwork.llm.columns import document_key, let, sanitize_text, unique_column_name
from flintwork.operators.graph.components import find_component_roots
from flintwork.operators.skew import lookup_join
from flintwork.sizing import repartition_if_small
from flintwork.storage import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
PIVOT_SEED = 7
SHINGLE_BATCH_SIZE = 65_536
BUCKET_COLUMNS = ["mask", "agreed"]


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed 64-bit integer) and ``component_id`` for each row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is the smallest
    ``doc_id`` in the row's connected component, and is null only if every ID in the component is null. Texts with
    no words, including nulls, have fingerprint 0 and are matched like any other.
    """
    members = _with_roots(docs, col("doc_id"), shingle_words, max_distance)
    component_ids = materialize(
        members.groupBy("root").agg(F.min("member").alias("component_id"))
    )
    grouped = lookup_join(members, component_ids, ["root"])
    return grouped.select(col("member").alias("doc_id"), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one unmodified row per ``group_near_duplicates`` component.

    The row with the smallest ID is kept (nulls last). Ties on both ID and text are broken arbitrarily.
    """
    members = _with_roots(docs, document_key(), shingle_words, max_distance)
    join_key = unique_column_name(docs, "member")
    first_member = min_by("member", struct(isnull("member.doc_id"), "member"))
    retained_keys = (
        members.groupBy("root")
        .agg(first_member.alias("first"))
        .select(col("first").alias(join_key))
    )
    # The deduplication and the join share one shuffle of the texts, as long as it is an inner join with no key cast.
    keyed_docs = docs.withColumn(
        join_key, document_key().cast(retained_keys.schema[join_key].dataType)
    )
    return (
        keyed_docs.dropDuplicates([join_key])
        .join(retained_keys, join_key)
        .drop(join_key)
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of non-null text. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle is counted, and a
    text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = 2,
    n_pivots: int = 24,
    max_cell: int = 256,
) -> DataFrame:
    """Return ``fingerprint`` edges (``low`` < ``high``) with the same connectivity as all near-duplicate pairs.

    Each bucket emits a spanning forest of its pairs, so a dense cluster needs only one edge per member per bucket.
    ``n_pivots`` and ``max_cell`` (the bucket size limit) tune performance and never affect connectivity.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or n_pivots < 1:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}, and there must be a pivot"
        )
    pivots = np.random.default_rng(PIVOT_SEED).integers(
        0, 2**FINGERPRINT_BITS, n_pivots, np.uint64
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket_ids, values in _rebatch_by_bucket(batches):
            left_idx, right_idx = find_near_pairs(
                bucket_ids, values.view(np.uint64), pivots, max_distance
            )
            roots = _min_per_component(values, left_idx, right_idx)
            yield pa.record_batch(
                {"low": roots[roots != values], "high": values[roots != values]}
            )

    # A bucket above this size has more than max_distance unmasked bits, so every band gets at least one bit.
    bucketed = _assign_buckets(
        fingerprints.select("fingerprint").distinct(),
        max_distance + 1,
        max(max_cell, 2**max_distance),
    )
    return (
        bucketed.repartition(*BUCKET_COLUMNS)
        .sortWithinPartitions(*BUCKET_COLUMNS)
        .mapInArrow(find_partition_edges, "low bigint, high bigint")
    )


def find_near_pairs(
    bucket_ids: np.ndarray, values: np.ndarray, pivots: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs of unsigned ``values`` in the same bucket and within ``max_distance`` bits."""
    pivot_distances = np.bitwise_count(pivots[:, None] ^ values).astype(np.int8)
    # Sort by bucket and distance to the first pivot so each row's candidates immediately follow it.
    sort_keys = bucket_ids * 4 * FINGERPRINT_BITS + pivot_distances[0]
    order = np.argsort(sort_keys, kind="stable")
    sort_keys = np.append(sort_keys[order], np.iinfo(np.int64).max)
    rows = np.arange(len(values))
    offset = 1
    matches = [np.empty((2, 0), np.int64)]
    while len(rows := rows[sort_keys[rows + offset] - sort_keys[rows] <= max_distance]):
        pairs = np.stack([order[rows], order[rows + offset]])
        for distances in pivot_distances[1:]:
            pairs = pairs[
                :, np.abs(distances[pairs[0]] - distances[pairs[1]]) <= max_distance
            ]
        matches.append(
            pairs[
                :, np.bitwise_count(values[pairs[0]] ^ values[pairs[1]]) <= max_distance
            ]
        )
        offset += 1
    left_idx, right_idx = np.concatenate(matches, axis=1)
    return left_idx, right_idx


def _with_roots(
    docs: DataFrame, member: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``member``, its ``fingerprint`` and the ``root`` fingerprint of its connected component."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = repartition_if_small(docs.select("doc_id", "text"))
    members = materialize(
        texts.select(
            member.alias("member"),
            simhash(sanitize_text(), shingle_words).alias("fingerprint"),
        )
    )
    roots = find_component_roots(
        find_near_duplicate_edges(members, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return lookup_join(members, roots, ["fingerprint"], "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(shingle_size)])
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    while digests := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
        signed=True,
    )


def _assign_buckets(fingerprints: DataFrame, n_bands: int, max_cell: int) -> DataFrame:
    """Assign each ``fingerprint`` to all of its buckets, keyed by ``mask`` and the masked value ``agreed``."""
    pending = fingerprints.withColumn(
        "masks", lit(_initial_masks(n_bands)).cast("array<bigint>")
    )
    result = None
    while True:
        bucketed = pending.select(explode("masks").alias("mask"), "fingerprint")
        bucketed = materialize(
            bucketed.withColumn("agreed", col("fingerprint").bitwiseAND(col("mask")))
        )
        oversized = (
            bucketed.groupBy(*BUCKET_COLUMNS).count().filter(col("count") > max_cell)
        )
        oversized = materialize(
            oversized.select(
                *BUCKET_COLUMNS, _refine_masks(col("mask"), n_bands).alias("masks")
            )
        )
        is_done = oversized.isEmpty()
        flagged = (
            bucketed.withColumn("masks", lit(None))
            if is_done
            else lookup_join(bucketed, oversized, BUCKET_COLUMNS, "left")
        )
        within_limit = flagged.filter(isnull("masks")).select(
            *BUCKET_COLUMNS, "fingerprint"
        )
        result = within_limit if result is None else result.union(within_limit)
        if is_done:
            return result
        pending = flagged.filter(isnotnull("masks"))


def _initial_masks(n_bands: int) -> list[int]:
    unsigned_masks = [
        sum(1 << bit for bit in range(band, FINGERPRINT_BITS, n_bands))
        for band in range(n_bands)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _refine_masks(mask: Column, n_bands: int) -> Column:
    """Assign the unmasked bits to bands round-robin and return ``mask`` extended with each band."""

    def extend_mask(bits: Column, band: Column) -> Column:
        band_bits = F.filter(bits, lambda _, i: i % n_bands == band)
        one = lit(1).cast("bigint")
        return aggregate(
            band_bits,
            mask,
            lambda acc, bit: acc.bitwiseOR(call_function("shiftleft", one, bit)),
        )

    unmasked_bits = F.filter(
        sequence(lit(0), lit(FINGERPRINT_BITS - 1)), lambda bit: getbit(mask, bit) == 0
    )
    return let(
        unmasked_bits,
        lambda bits: transform(
            lit(list(range(n_bands))), lambda band: extend_mask(bits, band)
        ),
    )


def _rebatch_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Realign sorted batches on bucket boundaries, yielding bucket IDs and fingerprints."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered,
                [batch[name].to_numpy() for name in (*BUCKET_COLUMNS, "fingerprint")],
            ]
        )
        bucket_ids = np.append(0, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0).cumsum())
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        yield bucket_ids[:last_bucket_start], rows[2, :last_bucket_start]
        buffered = rows[:, last_bucket_start:]
    yield np.zeros(buffered.shape[1], np.int64), buffered[2]


def _min_per_component(
    values: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the minimum value in each element's connected component, given edges as index pairs."""
    min_values = values.copy()
    while (min_values[left_idx] != min_values[right_idx]).any():
        np.minimum.at(min_values, left_idx, min_values[right_idx])
        np.minimum.at(min_values, right_idx, min_values[left_idx])
    return min_values
