"""PageRank by iteratively propagating ranks along the edges.

Every rank starts at 1. An iteration sets it to ``reset + (1 - reset) * inflow``, where the inflow is the sum
of ``rank / out_degree`` over the incoming edges. Vertices without outgoing edges contribute nothing. The
final ranks are normalized to sum to the number of vertices.

Vertices are indexed first, so that ranks can be stored in arrays, one per block of vertices. The edges are
partitioned once and never reshuffled. Each iteration shuffles only the partial sums per target, also packed
into arrays, which leaves them correctly partitioned for the next iteration.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, monotonically_increasing_id, shiftright

from flintwork.operators.graph.property_graph import ENDPOINT_COLUMNS, PropertyGraph
from flintwork.operators.graph.transitions import Transitions, cached_transitions
from flintwork.storage import checkpoint, materialize

ITERATIONS_PER_CHECKPOINT = 5
# When running to a tolerance, ranks are shuffled with eight more digits of precision than it requires.
RESOLUTION_PER_TOLERANCE = 1e-8
VERTEX_INDEX_COL = "_number"
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
ROW_BITS = 33


def compute_edge_weights(graph: PropertyGraph) -> DataFrame:
    """Return the edges with a ``weight``: the fraction of the source's rank that each edge propagates."""
    with_degrees = graph.attach(
        graph.with_known(graph.raw_edges, "dst"), "src", graph.out_degrees()
    )
    return with_degrees.select(
        *graph.raw_edges.drop("weight").columns, (1 / col("out_degree")).alias("weight")
    )


def pagerank(
    graph: PropertyGraph, reset: float = 0.15, iterations: int = 10
) -> DataFrame:
    """Return the vertices with their ``pagerank`` after exactly ``iterations`` iterations."""
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    with _open_random_walk(graph, reset) as walk:
        ranks = None
        for n_completed in range(0, iterations, ITERATIONS_PER_CHECKPOINT):
            ranks = walk.advance(
                ranks, min(ITERATIONS_PER_CHECKPOINT, iterations - n_completed)
            )
    return walk.ranked_vertices(ranks)


def converged_pagerank(
    graph: PropertyGraph, reset: float = 0.15, tolerance: float = 0.01
) -> DataFrame:
    """Return the vertices with a ``pagerank`` whose relative error is guaranteed to be within ``tolerance``."""
    if not 0 < tolerance < 1:
        raise ValueError("tolerance must lie between 0 and 1")
    # Tighten the bound, since a rank and the normalization total may have errors in opposite directions.
    max_error = tolerance / (2 + tolerance)
    with _open_random_walk(
        graph, reset, resolution=reset * tolerance * RESOLUTION_PER_TOLERANCE
    ) as walk:
        ranks = walk.advance(None, ITERATIONS_PER_CHECKPOINT)
        while True:
            ranks, max_relative_delta, total_delta = walk.refine(
                ranks, ITERATIONS_PER_CHECKPOINT
            )
            if (
                _error_bound(max_relative_delta, total_delta, reset, max_error)
                <= max_error
            ):
                break
    return walk.ranked_vertices(ranks)


@dataclass(frozen=True)
class _RandomWalk:
    """Indexed vertices and the cached transitions between them, used to propagate rank vectors."""

    vertices: DataFrame
    n_vertices: int
    edges: Transitions
    reset: float

    def advance(self, ranks: DataFrame | None, iterations: int) -> DataFrame:
        layout = self.edges.blocks
        if ranks is None:
            ranks = layout.constant(self.vertices.sparkSession, 1.0)
        for _ in range(iterations):
            ranks = self._iterate(ranks)
        return checkpoint(layout.combine(lambda values: {"values": values}, ranks))

    def refine(
        self, ranks: DataFrame, iterations: int
    ) -> tuple[DataFrame, float, float]:
        """Advance converging ranks, and return them with their maximum relative delta and total absolute delta.

        Only the first iteration shuffles full ranks. The update is linear, so later iterations shuffle the delta
        from ``ranks``, which compresses better as it shrinks.
        """
        layout = self.edges.blocks
        first_delta = delta = checkpoint(
            layout.combine(_compute_delta, ranks, self._iterate(ranks))
        )
        for _ in range(iterations - 1):
            delta = first_delta.union(self.edges.carry(delta, 1 - self.reset))
        new_ranks = checkpoint(
            layout.combine(_apply_delta, ranks, delta, figures=("relative", "total"))
        )
        return (
            new_ranks.drop("relative", "total"),
            *new_ranks.agg(F.max("relative"), F.sum("total")).first(),
        )

    def ranked_vertices(self, ranks: DataFrame) -> DataFrame:
        entries = (
            self.edges.blocks.entries(ranks)
            .toDF(VERTEX_INDEX_COL, "_rank")
            .filter(col(VERTEX_INDEX_COL) < self.n_vertices)
        )
        normalized_rank = col("_rank") / entries.agg(avg("_rank")).scalar()
        # Force a sort-merge join: the packed vector has few rows, so Spark would otherwise broadcast all its entries.
        joined = self.vertices.join(entries.hint("merge"), VERTEX_INDEX_COL, "left")
        return joined.withColumn("pagerank", normalized_rank).drop(
            VERTEX_INDEX_COL, "_rank"
        )

    def _iterate(self, ranks: DataFrame) -> DataFrame:
        return self.edges.carry(ranks, 1 - self.reset, base=self.reset)


@contextmanager
def _open_random_walk(
    graph: PropertyGraph, reset: float, resolution: float = 0.0
) -> Iterator[_RandomWalk]:
    if not 0 < reset < 1:
        raise ValueError("the reset probability must lie between 0 and 1")
    vertices, edges, n_vertices = _index_vertices(graph)
    with cached_transitions(edges, n_vertices, resolution) as transitions:
        yield _RandomWalk(vertices, n_vertices, transitions, reset)


def _index_vertices(graph: PropertyGraph) -> tuple[DataFrame, DataFrame, int]:
    """Return the vertices with contiguous zero-based indices, the edges mapped to them, and the vertex count.

    Both DataFrames are materialized, so losing an executor neither changes the indices nor recomputes the joins.
    """
    with_ids = materialize(
        graph.vertices.withColumn(VERTEX_INDEX_COL, monotonically_increasing_id())
    )
    partition_id = shiftright(VERTEX_INDEX_COL, ROW_BITS)
    row_index = col(VERTEX_INDEX_COL) % 2**ROW_BITS
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
    )
    vertices = with_ids.withColumn(
        VERTEX_INDEX_COL, lit(offsets)[partition_id] + row_index
    )
    edges = graph.raw_edges.select(*ENDPOINT_COLUMNS)
    for endpoint in ENDPOINT_COLUMNS:
        edges = (
            graph.attach(edges, endpoint, vertices.select("id", VERTEX_INDEX_COL))
            .drop(endpoint)
            .withColumnRenamed(VERTEX_INDEX_COL, endpoint)
        )
    return vertices, materialize(edges), sum(partition_sizes.values())


def _compute_delta(earlier: np.ndarray, later: np.ndarray) -> dict:
    return {"values": later - earlier}


def _apply_delta(ranks: np.ndarray, change: np.ndarray) -> dict:
    new_ranks = ranks + change
    abs_delta = np.abs(change)
    return {
        "values": new_ranks,
        "relative": (abs_delta / new_ranks).max(initial=0),
        "total": abs_delta.sum(),
    }


def _error_bound(
    max_relative_delta: float, total: float, reset: float, max_error: float
) -> float:
    """Return an upper bound on the relative error of every rank, given the latest delta.

    The remaining error is the sum of repeated propagations of that delta. Each of the first ``n_steps``
    propagations adds at most ``max_relative_delta`` to any rank, in relative terms. The rest form a geometric
    series bounded using the ``total`` absolute delta, which shrinks by a factor of ``decay`` per step.
    """
    if not total:
        return 0.0
    decay = (1 - reset) ** ITERATIONS_PER_CHECKPOINT
    series_bound = total * decay / (1 - decay) / reset
    n_steps = max(0, math.ceil(math.log(max_error / 10 / series_bound, decay)))
    head_bound = n_steps * max_relative_delta
    tail_bound = series_bound * decay**n_steps
    return (head_bound + tail_bound) / (1 - head_bound) if head_bound < 1 else math.inf
