"""Motif search: find the occurrences of a small edge pattern in a graph.

Different names may bind the same vertex or edge, and parallel edges multiply the matches. Duplicate edges
are therefore collapsed to one row with a count before joining, and the matches are expanded only at the end.
"""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from flintwork.operators.graph.property_graph import (
    EDGE_COUNT_COL,
    ENDPOINT_COLUMNS,
    PropertyGraph,
    count_edge_occurrences,
)
from flintwork.operators.skew import (
    HeavyKeys,
    lookup_join,
    many_to_many_join,
    repeat_rows,
)
from flintwork.sizing import materialize_if_large
from flintwork.storage import materialize

# (source vertex name, edge name, target vertex name)
MotifEdge = tuple[str, str, str]

MUTUAL_MOTIF = (("a", "e", "b"), ("b", "e2", "a"))


def find(graph: PropertyGraph, motif: Sequence[MotifEdge]) -> DataFrame:
    """Return one row per match of a connected motif, with a struct column for each named vertex and edge.

    For directed triangles, ``find_three_cycles`` avoids the paths through hubs that a general search must enumerate.
    """
    vertex_names = list(
        dict.fromkeys(name for source, _, target in motif for name in (source, target))
    )
    edge_names = [name for _, name, _ in motif]
    if not motif or len({*vertex_names, *edge_names}) < len(vertex_names) + len(
        edge_names
    ):
        raise ValueError(
            "a motif needs at least one edge, and a name of its own for each edge"
        )

    distinct_edges = materialize_if_large(count_edge_occurrences(graph.raw_edges))
    first_edge, *remaining_edges = _plan_join_order(motif)
    matches = _bind_motif_edge(distinct_edges, first_edge)
    for edge in remaining_edges:
        candidates = _bind_motif_edge(distinct_edges, edge).withColumnRenamed(
            EDGE_COUNT_COL, "_more"
        )
        join_keys = [
            name
            for name in vertex_names
            if name in matches.columns and name in candidates.columns
        ]
        joined = many_to_many_join(matches, candidates, join_keys)
        matches = materialize_if_large(
            joined.withColumn(EDGE_COUNT_COL, col(EDGE_COUNT_COL) * col("_more")).drop(
                "_more"
            )
        )

    # Joining to the vertices also drops matches that contain a dangling edge.
    resolved = matches
    for name in vertex_names:
        vertices = graph.vertices.select(
            col("id").alias(name), struct("*").alias("_vertex")
        )
        joined = lookup_join(
            resolved,
            vertices,
            [name],
            find_heavy=partial(HeavyKeys.find, matches, [name]),
        )
        resolved = joined.withColumn(name, col("_vertex")).drop("_vertex")
    return repeat_rows(resolved, EDGE_COUNT_COL).select(
        *dict.fromkeys(name for edge in motif for name in edge)
    )


def find_one_way_edges(graph: PropertyGraph) -> DataFrame:
    """Return the edges that have no reverse edge.

    One shuffle partitions the edges by vertex pair, and a pair's edges are kept if they all have the same direction.
    The few heavy pairs would overload a task, so they use a broadcast anti join against their reversed edges instead.
    An edge and its reverse share endpoints, so only the remaining edges need validating against the vertices.
    """
    edges = _canonicalize_edges(graph.raw_edges)
    is_swapped = col("_swapped")
    # Both endpoints of a heavy pair are hubs, so skip sampling unless both endpoint columns have hubs.
    is_heavy = (
        HeavyKeys.find(edges, ENDPOINT_COLUMNS).holds(ENDPOINT_COLUMNS)
        if all(map(graph.hubs, ENDPOINT_COLUMNS))
        else lit(False)
    )
    light_edges = edges.filter(~is_heavy)
    heavy_edges = edges.filter(is_heavy)

    window = Window.partitionBy(*ENDPOINT_COLUMNS)
    light_edges = light_edges.withColumn(
        "_one_way", F.min(is_swapped).over(window) == F.max(is_swapped).over(window)
    ).filter("_one_way")
    reverse_edges = heavy_edges.select(
        *ENDPOINT_COLUMNS, (~is_swapped).alias("_swapped")
    ).distinct()
    heavy_edges = lookup_join(
        heavy_edges,
        broadcast(reverse_edges),
        reverse_edges.columns,
        "left_anti",
        find_heavy=lambda: HeavyKeys({}),
    )
    return graph.subgraph(
        _swap_endpoints(heavy_edges.unionByName(light_edges.drop("_one_way"))).drop(
            "_swapped"
        )
    ).edges


def count_two_hop_paths(graph: PropertyGraph) -> DataFrame:
    """Count the two-hop paths from ``a_id`` to a different vertex ``c_id``.

    ``n_chains`` is the number of paths, and ``n_between`` is the number of distinct intermediate vertices.
    """
    first_hop = graph.links.toDF("a_id", "b_id", "first")
    second_hop = graph.links.toDF("b_id", "c_id", "second")
    return (
        many_to_many_join(first_hop, second_hop, ["b_id"])
        .filter(col("a_id") != col("c_id"))
        .groupBy("a_id", "c_id")
        .agg(
            F.sum(col("first") * col("second")).alias("n_chains"),
            count("*").alias("n_between"),
        )
    )


def find_three_cycles(graph: PropertyGraph) -> DataFrame:
    """Return ``a_id``, ``b_id`` and ``c_id`` for every match of the cycle a -> b -> c -> a.

    Each cycle is found once, from its lowest-degree vertex, and then emitted in all rotations. A
    vertex has at most ``sqrt(2 * edges)`` neighbours of higher degree, which avoids enumerating the
    paths through a hub, whose count is quadratic in its degree.
    """
    edges = materialize(_orient_by_degree(graph))
    ascending_edges = edges.filter("rises").drop("rises").toDF("a_id", "b_id", "ab")
    descending_edges = (
        edges.filter(~col("rises")).drop("rises").toDF("c_id", "a_id", "ca")
    )
    closing_edges = edges.drop("rises").toDF("b_id", "c_id", "bc")
    # A pair's wedge count is bounded by its lower degree, and both join inputs come directly from a shuffle, so
    # adaptive query execution splits skewed partitions. Wedges are therefore computed once, without skew sampling.
    cycles = materialize(
        ascending_edges.join(descending_edges, "a_id").join(
            closing_edges, ["b_id", "c_id"]
        )
    )

    a = col("a_id")
    b = col("b_id")
    c = col("c_id")
    rotations = array(
        _vertex_triple(a, b, c), _vertex_triple(b, c, a), _vertex_triple(c, a, b)
    )
    rotated = cycles.select(
        inline(rotations), (col("ab") * col("bc") * col("ca")).alias(EDGE_COUNT_COL)
    )
    n_edges = col(EDGE_COUNT_COL)
    self_loops = edges.filter(col("src") == col("dst")).select(
        "src", "src", "src", n_edges * n_edges * n_edges
    )
    return repeat_rows(rotated.union(self_loops), EDGE_COUNT_COL)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and order the endpoints so that ``src`` < ``dst``, flagging reversed edges as ``_swapped``."""
    return _swap_endpoints(
        edges.filter(col("src") != col("dst")).withColumn(
            "_swapped", col("src") > col("dst")
        )
    )


def _swap_endpoints(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` in rows where ``_swapped`` is true."""
    is_swapped = col("_swapped")
    src = col("src")
    dst = col("dst")
    return edges.withColumns(
        {
            "src": when(is_swapped, dst).otherwise(src),
            "dst": when(is_swapped, src).otherwise(dst),
        }
    )


def _orient_by_degree(graph: PropertyGraph) -> DataFrame:
    """Return distinct edges with counts and ``rises``, true for self-loops and edges ascending by (degree, id).

    Degrees exist only for known vertices, so joining them also drops dangling edges.
    """
    endpoints = graph.raw_edges.select(explode(array(*ENDPOINT_COLUMNS)).alias("id"))
    degrees = endpoints.groupBy("id").count().join(graph.vertices.select("id"), "id")
    edges = count_edge_occurrences(graph.raw_edges.select(*ENDPOINT_COLUMNS))
    for endpoint in ENDPOINT_COLUMNS:
        edges = graph.attach(
            edges, endpoint, degrees.withColumnRenamed("count", f"{endpoint}_degree")
        )
    is_ascending = struct("src_degree", "src") <= struct("dst_degree", "dst")
    return edges.select(*ENDPOINT_COLUMNS, EDGE_COUNT_COL, is_ascending.alias("rises"))


def _vertex_triple(a: Column, b: Column, c: Column) -> Column:
    return struct(a.alias("a_id"), b.alias("b_id"), c.alias("c_id"))


def _bind_motif_edge(distinct_edges: DataFrame, edge: MotifEdge) -> DataFrame:
    """Return the candidate matches for one motif edge, with endpoints aliased to the motif's vertex names."""
    source, name, target = edge
    if source == target:
        distinct_edges = distinct_edges.filter(col("src") == col("dst"))
    endpoints = [
        col(endpoint).alias(vertex)
        for vertex, endpoint in {source: "src", target: "dst"}.items()
    ]
    return distinct_edges.select(
        *endpoints,
        struct(*distinct_edges.drop(EDGE_COUNT_COL).columns).alias(name),
        EDGE_COUNT_COL,
    )


def _plan_join_order(motif: Sequence[MotifEdge]) -> Iterator[MotifEdge]:
    """Yield motif edges greedily, so each shares as many vertices as possible (at least one) with earlier edges."""
    remaining, visited = list(motif), {motif[0][0]}
    while remaining:
        edge = max(
            remaining,
            key=lambda candidate: (candidate[0] in visited) + (candidate[2] in visited),
        )
        if visited.isdisjoint((edge[0], edge[2])):
            raise ValueError(
                "a motif must be connected, or it would pair every match of one part with the others"
            )
        remaining.remove(edge)
        visited.update((edge[0], edge[2]))
        yield edge
