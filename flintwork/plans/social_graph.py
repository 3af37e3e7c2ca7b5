"""Graph jobs that use ``people`` as the vertex table and ``edges`` as the edge table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from flintwork.operators.graph import motifs
from flintwork.operators.graph.components import connected_components
from flintwork.operators.graph.pagerank import (
    converged_pagerank,
    compute_edge_weights,
    pagerank,
)
from flintwork.operators.graph.property_graph import ENDPOINT_COLUMNS, PropertyGraph
from flintwork.operators.skew import lookup_join
from flintwork.sources.tables import read_table


def graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge whose endpoints are both in ``people``, with their names and ages."""
    return (
        _read_graph(spark, data_dir)
        .triplets()
        .select(
            "edge.src",
            col("source.name").alias("src_name"),
            col("source.age").alias("src_age"),
            "edge.dst",
            col("target.name").alias("dst_name"),
            col("target.age").alias("dst_age"),
            "edge.relationship",
        )
    )


def graph_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid edges, self-loops, parallel edges, sinks and isolated vertices in the raw tables."""
    return _read_graph(spark, data_dir).integrity_report()


def graph_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's in-degree, out-degree and mean source age over incoming edges."""
    return _read_graph(spark, data_dir).degrees(source_means=["age"])


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's connected component, identified by its smallest vertex id, and the component size."""
    return connected_components(_read_graph(spark, data_dir)).withColumnRenamed(
        "size", "n_people"
    )


def graph_pagerank(
    spark: SparkSession, data_dir: str, reset: float = 0.15, iterations: int = 10
) -> DataFrame:
    """Compute each person's PageRank using a fixed number of iterations."""
    return pagerank(_read_graph(spark, data_dir), reset, iterations)


def graph_pagerank_converged(
    spark: SparkSession, data_dir: str, reset: float = 0.15, tolerance: float = 0.01
) -> DataFrame:
    """Compute each person's PageRank, iterating until every rank is within ``tolerance`` of its limit."""
    return converged_pagerank(_read_graph(spark, data_dir), reset, tolerance).select(
        "id", "pagerank"
    )


def graph_edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge's PageRank weight, the reciprocal of its source's out-degree."""
    return compute_edge_weights(_read_graph(spark, data_dir))


def city_pagerank(
    spark: SparkSession, data_dir: str, older_than: int = 21
) -> DataFrame:
    """Return the total and mean PageRank of adults per city.

    Ranks are pre-aggregated by name so that common names do not cause row explosion in the join.
    """
    ranks_by_name = (
        graph_pagerank(spark, data_dir)
        .filter(col("age") > older_than)
        .groupBy("name")
        .agg(count("*").alias("n"), F.sum("pagerank").alias("rank"))
    )
    return (
        lookup_join(
            read_table(spark, data_dir, "cities").distinct(), ranks_by_name, ["name"]
        )
        .groupBy("city")
        .agg(F.sum("n").alias("n_people"), F.sum("rank").alias("total_rank"))
        .withColumn("mean_rank", col("total_rank") / col("n_people"))
    )


def graph_mutual_edges(
    spark: SparkSession,
    data_dir: str,
    motif: Sequence[motifs.MotifEdge] = motifs.MUTUAL_MOTIF,
) -> DataFrame:
    """Return motif matches with their attributes flattened into columns; by default, match mutual edges."""
    matches = motifs.find(_read_graph(spark, data_dir), motif)
    return matches.select(
        *[
            col(field.name)[attribute].alias(f"{field.name}_{attribute}")
            for field in matches.schema
            for attribute in field.dataType.names
            if attribute not in ENDPOINT_COLUMNS
        ]
    )


def graph_one_way_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges that have no reverse edge."""
    return motifs.find_one_way_edges(_read_graph(spark, data_dir))


def graph_motif_chains(
    spark: SparkSession, data_dir: str, relationship: str = "friend"
) -> DataFrame:
    """Count two-hop ``relationship`` paths and their distinct intermediate vertices for each pair of people."""
    return motifs.count_two_hop_paths(
        _read_graph(spark, data_dir).where_edges(col("relationship") == relationship)
    )


def graph_motif_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every directed 3-cycle, once per starting edge."""
    return motifs.find_three_cycles(_read_graph(spark, data_dir))


def _read_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    people = read_table(spark, data_dir, "people").select("id", "name", "age")
    return PropertyGraph(people, read_table(spark, data_dir, "edges"))
