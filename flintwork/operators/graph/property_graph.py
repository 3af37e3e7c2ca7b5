"""A directed graph with attributes on vertices and edges."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    lit,
    posexplode,
    rank,
    row_number,
    struct,
    when,
    zeroifnull,
)

from flintwork.operators.skew import HeavyKeys, lookup_join
from flintwork.sizing import materialize_if_large

ENDPOINT_COLUMNS = ("src", "dst")
EDGE_COUNT_COL = "_copies"


def count_edge_occurrences(edges: DataFrame) -> DataFrame:
    """Deduplicate ``edges`` and add each row's occurrence count as ``EDGE_COUNT_COL``."""
    return edges.groupBy(*edges.columns).agg(F.count("*").alias(EDGE_COUNT_COL))


def _count_by_source(pairs: DataFrame) -> DataFrame:
    """Count edges per (``src``, ``dst``) pair in ``EDGE_COUNT_COL``, using a shuffle on ``src`` that a join can reuse.

    ``_sent`` holds the source's total edge count on its first row and 0 on its other rows.
    """
    running_window = Window.partitionBy("src").orderBy("dst")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = pairs.select(
        *ENDPOINT_COLUMNS,
        row_number().over(running_window).alias("position"),
        rank().over(running_window).alias("first_copy"),
        F.count("*").over(running_window).alias("last_copy"),
        F.count("*").over(full_window).alias("total"),
    )
    return ranked.filter("position = first_copy").select(
        *ENDPOINT_COLUMNS,
        (col("last_copy") - col("first_copy") + 1).alias(EDGE_COUNT_COL),
        when(col("position") == 1, col("total")).otherwise(0).alias("_sent"),
    )


class PropertyGraph:
    """A graph of vertices with a unique ``id`` and edges from ``src`` to ``dst``. Other columns are attributes.

    An edge is valid only if both endpoints exist in the vertex table. Self-loops, parallel edges and duplicate
    rows all count as edges, and isolated vertices are allowed.
    """

    def __init__(self, vertices: DataFrame, edges: DataFrame):
        if "id" not in vertices.columns:
            raise ValueError(f"vertices need an id column, but have {vertices.columns}")
        if not set(ENDPOINT_COLUMNS) <= set(edges.columns):
            raise ValueError(
                f"edges need src and dst columns, but have {edges.columns}"
            )
        ids = (
            vertices.select("id").union(edges.select("src")).union(edges.select("dst"))
        )
        id_type = ids.schema["id"].dataType
        self.vertices = vertices.withColumn("id", col("id").cast(id_type))
        self.raw_edges = edges.withColumns(
            {endpoint: col(endpoint).cast(id_type) for endpoint in ENDPOINT_COLUMNS}
        )
        self._hubs: dict[str, HeavyKeys] = {}

    @cached_property
    def edges(self) -> DataFrame:
        """The edges whose endpoints both exist in the vertex table."""
        return self.with_known(self.raw_edges, "dst", "src")

    @cached_property
    def links(self) -> DataFrame:
        """The distinct (``src``, ``dst``) pairs of the valid edges, with their counts in ``EDGE_COUNT_COL``."""
        return materialize_if_large(
            count_edge_occurrences(self.edges.select(*ENDPOINT_COLUMNS))
        )

    def where_edges(self, condition: Column) -> "PropertyGraph":
        """Return a graph with the same vertices and only the edges that match ``condition``."""
        return PropertyGraph(self.vertices, self.raw_edges.filter(condition))

    def subgraph(self, edges: DataFrame) -> "PropertyGraph":
        """Return a graph over a subset of the raw edges. Reuses this graph's hubs, so ``edges`` is never sampled."""
        graph = PropertyGraph(self.vertices, edges)
        graph.hubs = self.hubs
        return graph

    def hubs(self, endpoint: str) -> HeavyKeys:
        """Return the skewed keys of ``endpoint``: vertices with too many edges for one task. Cached per graph."""
        if endpoint not in self._hubs:
            self._hubs[endpoint] = HeavyKeys.find(self.raw_edges, [endpoint])
        return self._hubs[endpoint]

    def attach(
        self,
        edges: DataFrame,
        endpoint: str,
        vertex_attrs: DataFrame,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``vertex_attrs`` (one row per ``id``) to a subset of the edges on ``endpoint``, handling hub skew."""
        return lookup_join(
            edges,
            vertex_attrs.withColumnRenamed("id", endpoint),
            [endpoint],
            how,
            partial(self.hubs, endpoint),
        )

    def with_known(self, edges: DataFrame, *endpoints: str) -> DataFrame:
        """Filter ``edges`` to rows where each of ``endpoints`` references an existing vertex."""
        valid_edges = edges
        for endpoint in endpoints:
            valid_edges = self.attach(
                valid_edges, endpoint, self.vertices.select("id"), "left_semi"
            )
        return valid_edges.select(*edges.columns)

    def triplets(self) -> DataFrame:
        """Return one row per edge, with the struct columns ``source``, ``edge`` and ``target``."""
        triplets = self.raw_edges.select(*ENDPOINT_COLUMNS, struct("*").alias("edge"))
        for endpoint, name in zip(ENDPOINT_COLUMNS, ("source", "target")):
            triplets = self.attach(
                triplets, endpoint, self.vertices.select("id", struct("*").alias(name))
            )
        return triplets.select("source", "edge", "target")

    def out_degrees(self) -> DataFrame:
        """Return the ``id`` and ``out_degree`` of every vertex with an outgoing edge.

        Unknown sources are dropped after aggregation, when each is a single row.
        """
        by_source = self.with_known(self.raw_edges, "dst").groupBy(
            col("src").alias("id")
        )
        return by_source.agg(F.count("*").alias("out_degree")).join(
            self.vertices.select("id"), "id"
        )

    def degrees(self, source_means: Sequence[str] = ()) -> DataFrame:
        """Return the ``in_degree`` and ``out_degree`` of every vertex.

        For each vertex attribute X in ``source_means``, ``mean_source_X`` is its mean over the sources of
        the incoming edges. Edges are exploded to one row per endpoint, so a single aggregation computes all metrics.
        """
        edges = self.attach(
            self.raw_edges.select(*ENDPOINT_COLUMNS),
            "src",
            self.vertices.select("id", *source_means),
        )
        endpoints = self.with_known(edges, "dst").select(
            posexplode(array(*ENDPOINT_COLUMNS)).alias("_end", "id"), *source_means
        )
        is_incoming = col("_end") == ENDPOINT_COLUMNS.index("dst")
        return (
            endpoints.unionByName(self.vertices.select("id"), allowMissingColumns=True)
            .groupBy("id")
            .agg(
                count_if(is_incoming).alias("in_degree"),
                count_if(~is_incoming).alias("out_degree"),
                *[
                    avg(when(is_incoming, col(name))).alias(f"mean_source_{name}")
                    for name in source_means
                ],
            )
        )

    def integrity_report(self) -> DataFrame:
        """Return one row counting dropped edges by reason, self-loops, parallel edges, sinks and isolated vertices.

        Edge counts are aggregated by target vertex, matching the partitioning of the last join, so edges and vertices
        are counted in one pass. Out-degree is computed as total minus dropped edges, which avoids shuffling the
        valid edges by source again.
        """
        edge_count = col(EDGE_COUNT_COL)
        has_null = col("src").isNull() | col("dst").isNull()
        is_valid = col("src_known").isNotNull() & col("dst_known").isNotNull()
        edge_metrics = {
            "n_edges": edge_count,
            "n_null_endpoint": when(has_null, edge_count),
            "n_unknown_endpoint": when(~has_null & ~is_valid, edge_count),
            "n_kept": when(is_valid, edge_count),
            "n_self_loops": when(is_valid & (col("src") == col("dst")), edge_count),
            "n_parallel": when(is_valid, edge_count - 1),
        }
        is_target = col("_end") == ENDPOINT_COLUMNS.index("dst")
        out_degree_delta = col("_sent") - when(is_valid, 0).otherwise(edge_count)
        vertex_stats = (
            self._checked_pairs()
            .select("*", posexplode(array(*ENDPOINT_COLUMNS)).alias("_end", "id"))
            .filter(is_target | (col("src_known") & (out_degree_delta != 0)))
            .unionByName(self.vertices.select("id"), allowMissingColumns=True)
            .groupBy("id")
            .agg(
                bool_or(col("_end").isNull()).alias("is_vertex"),
                F.sum(when(~is_target, out_degree_delta).otherwise(0)).alias(
                    "n_outgoing"
                ),
                *[
                    F.sum(when(is_target, count)).alias(name)
                    for name, count in edge_metrics.items()
                ],
            )
        )
        has_no_outgoing = col("is_vertex") & (col("n_outgoing") == 0)
        has_incoming = col("n_kept").isNotNull()
        return vertex_stats.agg(
            count_if("is_vertex").alias("n_vertices"),
            *[zeroifnull(F.sum(name)).alias(name) for name in edge_metrics],
            count_if(has_no_outgoing & ~has_incoming).alias("n_isolated"),
            count_if(has_no_outgoing & has_incoming).alias("n_sinks"),
        )

    def _checked_pairs(self) -> DataFrame:
        """Return distinct raw endpoint pairs with ``EDGE_COUNT_COL``, and ``src_known``/``dst_known`` (true or null).

        ``_sent`` sums to each source's edge count. Hubs do not fit in one task, so they are aggregated by pair.
        """
        sources, targets = (
            self.vertices.select("id", lit(True).alias(f"{endpoint}_known"))
            for endpoint in ENDPOINT_COLUMNS
        )
        pairs = self.raw_edges.select(*ENDPOINT_COLUMNS)
        is_hub_source = self.hubs("src").holds(["src"])
        non_hub_pairs = _count_by_source(pairs.filter(~is_hub_source)).join(
            sources.withColumnRenamed("id", "src"), "src", "left"
        )
        hub_pairs = count_edge_occurrences(pairs.filter(is_hub_source)).withColumn(
            "_sent", col(EDGE_COUNT_COL)
        )
        return self.attach(
            non_hub_pairs.unionByName(self.attach(hub_pairs, "src", sources, "left")),
            "dst",
            targets,
            "left",
        )
