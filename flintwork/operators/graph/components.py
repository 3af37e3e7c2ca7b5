"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step rewires edges to the minimum node of a neighbourhood, until every component is a star rooted at its minimum
node. The edge count never grows, and the number of iterations is roughly logarithmic in component size. Minima
are aggregated map-side and high-degree nodes are salted, so one component can contain most of the graph.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    nullif,
    when,
)

from flintwork.operators.graph.property_graph import ENDPOINT_COLUMNS, PropertyGraph
from flintwork.operators.skew import HeavyKeys, lookup_join
from flintwork.storage import materialize


def connected_components(graph: PropertyGraph) -> DataFrame:
    """Return each vertex's ``id``, its ``component`` (the minimum reachable id) and the component's ``size``.

    Edge direction is ignored. A vertex with no edges, or only self-loops, forms its own component.
    """
    edges = graph.edges.select(
        least(*ENDPOINT_COLUMNS).alias("low"), greatest(*ENDPOINT_COLUMNS).alias("high")
    ).filter("low < high")
    roots = find_component_roots(edges).select(
        col("node").alias("id"), col("root").alias("component")
    )
    members = graph.vertices.select("id").join(roots, "id", "left")
    members = materialize(members.withColumn("component", coalesce("component", "id")))
    sizes = materialize(members.groupBy("component").agg(count("*").alias("size")))
    return lookup_join(members, sizes, ["component"]).select("id", "component", "size")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the component's minimum node. Edges must have ``low`` < ``high``.

    Each iteration is materialized to shared storage, so losing an executor reruns only that executor's tasks.
    """
    edges = materialize(edges.select("low", "high").distinct())
    while True:
        nodes = materialize(_aggregate_neighbourhoods(edges))
        n_edges, n_unconverged = nodes.agg(
            F.sum("n_smaller"), count_if(~col("settled"))
        ).first()
        if not n_unconverged:
            return edges.select(col("high").alias("node"), col("low").alias("root"))
        # Large-star leaves ``high`` unchanged, so these counts identify the heavy keys for both steps.
        find_heavy_keys = partial(HeavyKeys.from_counts, nodes, ["node"], total=n_edges)
        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        minima = nodes.filter("n_larger > 0").select(col("node").alias("low"), "least")
        joined = lookup_join(
            edges, minima, ["low"], find_heavy=partial(find_heavy_keys, "n_larger")
        )
        edges = materialize(
            _small_star(
                joined.select(col("least").alias("low"), "high"),
                find_heavy_keys("n_smaller"),
            )
        )


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with ``least``, the minimum of the node and its neighbours.

    ``settled`` marks a star centre or leaf. ``n_smaller`` and ``n_larger`` count its smaller and larger neighbours.
    """
    endpoints = edges.select(explode(array("low", "high")).alias("node"), "low")
    degree = count("*")
    n_smaller = count("smaller")
    return (
        endpoints.select("node", nullif("low", "node").alias("smaller"))
        .groupBy("node")
        .agg(
            coalesce(F.min("smaller"), "node").alias("least"),
            ((n_smaller == 0) | (degree == 1)).alias("settled"),
            n_smaller.alias("n_smaller"),
            (degree - n_smaller).alias("n_larger"),
        )
    )


def _small_star(edges: DataFrame, heavy_keys: HeavyKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them.

    The edges of the few ``heavy_keys`` span multiple tasks, so their minima are aggregated separately and
    broadcast without salting.
    """
    heavy_minima = (
        edges.filter(heavy_keys.holds(["high"]))
        .groupBy("high")
        .agg(F.min("low").alias("least"))
    )
    edges = lookup_join(
        edges,
        broadcast(heavy_minima),
        ["high"],
        "left",
        find_heavy=lambda: HeavyKeys({}),
    )
    min_neighbour = coalesce(
        "least", F.min("low").over(Window.partitionBy(*heavy_keys.join_keys(["high"])))
    )
    edges = heavy_keys.scatter(edges, ["high"]).withColumn("least", min_neighbour)
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return edges.select(col("least").alias("low"), new_high.alias("high")).distinct()
