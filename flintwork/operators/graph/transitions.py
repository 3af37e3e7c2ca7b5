"""A sparse block matrix of graph edges, for iteratively propagating vertex values.

The edges from one vertex block to another form a tile. Tiles are partitioned by source block, cached and never
reshuffled. Each tile emits its per-target sums as one row, which takes far fewer bytes than one row per sum.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, xxhash64

from flintwork.operators.graph.block_vectors import (
    BLOCK_PART_SCHEMA,
    BlockLayout,
    pack,
    pack_deltas,
    unpack,
    unpack_deltas,
)
from flintwork.operators.skew import SHARD, HeavyKeys
from flintwork.session import (
    SHUFFLE_PARTITIONS_KEY,
    default_settings,
    get_shuffle_partitions,
)
from flintwork.storage import persisted

# These limits bound per-task memory. A block that far exceeds the edge limit because of hubs is sharded.
VERTICES_PER_BLOCK = 2**20
EDGES_PER_BLOCK = 2**23
# Below this size, per-tile overhead outweighs the gain from extra parallelism.
MIN_EDGES_PER_TILE = 2**12

TILE_SCHEMA = (
    "target_block long, targets binary, starts binary, sources binary, degrees binary"
)


@dataclass(frozen=True)
class Transitions:
    """A transition matrix stored as cached tiles. ``crowded`` identifies the skewed blocks, which are sharded."""

    tiles: DataFrame
    blocks: BlockLayout
    crowded: HeavyKeys

    def carry(self, vector: DataFrame, damping: float, base: float = 0.0) -> DataFrame:
        """Split ``damping`` times each vertex's value evenly over its out-edges, sum by target and add ``base``."""
        blocks = self.blocks

        def compute_contributions(tiles: pa.Table, parts: pa.Table) -> pa.Table:
            values = damping * blocks.add_up(parts)
            # Only a block's first shard adds the base.
            shard_base = (
                0.0 if SHARD in parts.column_names and parts[SHARD][0].as_py() else base
            )
            contributions = [
                (parts["block"][0].as_py(), None, np.full(blocks.length, shard_base))
            ]
            for tile in tiles.to_pylist():
                edge_values = values[unpack(tile["sources"])] / unpack(tile["degrees"])
                sums = np.add.reduceat(edge_values, unpack_deltas(tile["starts"]))
                contributions.append((tile["target_block"], tile["targets"], sums))
            return blocks.as_parts(contributions)

        keys = self.crowded.join_keys(["block"])
        replicated = self.crowded.replicate(vector, ["block"])
        return (
            self.tiles.groupBy(*keys)
            .cogroup(replicated.groupBy(*keys))
            .applyInArrow(compute_contributions, BLOCK_PART_SCHEMA)
        )


@contextmanager
def cached_transitions(
    edges: DataFrame, n_vertices: int, resolution: float = 0.0
) -> Iterator[Transitions]:
    """Build and cache the tiles for ``edges``, whose ``src`` and ``dst`` are vertex indices below ``n_vertices``.

    ``edges`` must be read from storage so that a retried task sees the rows in the same order.
    """
    spark = edges.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    n_blocks = _choose_block_count(
        n_vertices, edges.count(), spark.sparkContext.defaultParallelism
    )
    blocks = BlockLayout(n_blocks, math.ceil(n_vertices / n_blocks), resolution)
    block_edges = edges.select(
        blocks.block("src").alias("block"),
        blocks.position("src").alias("source"),
        "dst",
    )
    skewed_blocks = _find_skewed_blocks(block_edges)
    keys = skewed_blocks.join_keys(["block"])
    degrees = (
        block_edges.filter(skewed_blocks.holds(["block"]))
        .groupBy("block", "source")
        .count()
    )
    tiles = (
        skewed_blocks.scatter(
            block_edges, ["block"], by=xxhash64(monotonically_increasing_id())
        )
        .groupBy(*keys)
        .cogroup(
            skewed_blocks.replicate(
                degrees.toDF("block", "position", "degree"), ["block"]
            ).groupBy(*keys)
        )
        .applyInArrow(
            lambda shard, total_degrees: _build_tiles(
                shard, total_degrees, blocks, keys
            ),
            ", ".join([*(f"{key} int" for key in keys), TILE_SCHEMA]),
        )
        .repartition(n_partitions, *keys)
        .sortWithinPartitions(*keys)
    )
    with default_settings(spark, {SHUFFLE_PARTITIONS_KEY: n_partitions}), persisted(
        tiles
    ) as cached:
        # Spark only uses a cached table's partitioning and sort order once the cache is materialized.
        cached.count()
        yield Transitions(cached, blocks, skewed_blocks)


def _choose_block_count(n_vertices: int, n_edges: int, n_cores: int) -> int:
    """Return the fewest blocks that keep the cores busy and fit in memory, as each may emit a partial sum per vertex.

    The minimum is two, because Spark loses the sort order of a cached table that has a single row.
    """
    useful_parallelism = min(n_cores, math.isqrt(n_edges // MIN_EDGES_PER_TILE))
    return max(
        2,
        useful_parallelism,
        math.ceil(n_vertices / VERTICES_PER_BLOCK),
        math.ceil(n_edges / EDGES_PER_BLOCK),
    )


def _find_skewed_blocks(edges: DataFrame) -> HeavyKeys:
    n_shards = F.round(count("*") / EDGES_PER_BLOCK).cast("int").alias("shards")
    return HeavyKeys(
        dict(
            edges.groupBy(xxhash64("block"))
            .agg(n_shards)
            .filter(col("shards") > 1)
            .collect()
        )
    )


def _build_tiles(
    edges: pa.Table, total_degrees: pa.Table, blocks: BlockLayout, keys: list[str]
) -> pa.Table:
    """Build one shard's tiles, with edges sorted by target. ``total_degrees`` holds a sharded block's out-degrees."""
    sources = edges["source"].to_numpy()
    targets = edges["dst"].to_numpy()
    degrees = np.bincount(sources, minlength=blocks.length)
    degrees[total_degrees["position"].to_numpy()] = total_degrees["degree"].to_numpy()
    order = np.argsort(targets % blocks.count * blocks.length + targets // blocks.count)
    tile_sizes = np.bincount(targets % blocks.count)
    tiles = []
    for target_block, edge_indices in enumerate(np.split(order, tile_sizes.cumsum())):
        if len(edge_indices):
            positions, starts = np.unique(
                targets[edge_indices] // blocks.count, return_index=True
            )
            tile = {
                "target_block": target_block,
                "targets": pack_deltas(positions),
                "starts": pack_deltas(starts),
                "sources": pack(sources[edge_indices]),
                "degrees": pack(degrees[sources[edge_indices]]),
            }
            tiles.append({key: edges[key][0] for key in keys} | tile)
    return pa.Table.from_pylist(tiles)
