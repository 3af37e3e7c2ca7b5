"""Relational jobs: filters, projections, joins, aggregations and exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, broadcast, col

from flintwork.functions.numbers import is_even, is_finite, to_wide_decimal
from flintwork.operators.ordering import top_n_rows
from flintwork.operators.skew import many_to_many_join
from flintwork.sources.literals import from_rows, from_tuples, from_values
from flintwork.sources.parquet import create_parquet
from flintwork.sources.tables import read_table
from flintwork.storage import resolve_output_path

BONDS = (
    Row(relationship="friend", bond="close"),
    Row(relationship="follow", bond="loose"),
)
BOND_POINTS = (("close", 3), ("loose", 1))
MILESTONE_AGES = (18, 21, 30, 40, 65)

DELAY_EXPRESSIONS = (
    "line_id",
    "CAST(line_id AS STRING) AS id_text",
    "CAST(value AS STRING) AS value",
    "(arrived_at - event_time) DIV INTERVAL '0.000001' SECOND AS delay_micros",
    "arrived_at - event_time > INTERVAL 10 MINUTES AS delayed",
)


def segment_order_value(
    spark: SparkSession, data_dir: str, min_price: float = 100_000.0
) -> DataFrame:
    """Return the count and mean price of orders above ``min_price`` per customer market segment.

    Orders are pre-aggregated per customer to avoid join skew from customers with many orders.
    """
    price = col("o_totalprice")
    customer_totals = (
        read_table(spark, data_dir, "orders")
        .filter((price > min_price) & is_finite(price))
        .groupBy(col("o_custkey").alias("c_custkey"))
        .agg(F.count("*").alias("n"), F.sum(price).alias("total"))
    )
    return (
        customer_totals.join(read_table(spark, data_dir, "customer"), "c_custkey")
        .groupBy(col("c_mktsegment").alias("segment"))
        .agg(
            F.sum("n").alias("n_orders"),
            (F.sum("total") / F.sum("n")).alias("mean_price"),
        )
    )


def people_parquet_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export ``people`` to a new Parquet directory, failing if it already exists."""
    return create_parquet(
        read_table(spark, data_dir, "people"),
        resolve_output_path(spark, output, "people"),
    )


def people_preview(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return a deterministic preview of the first ``count`` people, ordered by name and id."""
    return top_n_rows(
        read_table(spark, data_dir, "people"), [asc_nulls_last("name"), "id"], count
    )


def mean_height_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean height per age, ignoring null heights and treating null age as its own group."""
    return (
        read_table(spark, data_dir, "people")
        .groupBy("age")
        .agg(avg("height").alias("mean_height"))
    )


def people_city_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ``people`` to ``cities`` on exact name, returning every matching pair."""
    people = read_table(spark, data_dir, "people")
    cities = read_table(spark, data_dir, "cities")
    return many_to_many_join(people, cities, ["name"])


def inline_lookup_join(
    spark: SparkSession,
    data_dir: str,
    bonds: Sequence[Row] = BONDS,
    points: Sequence[tuple[str, int]] = BOND_POINTS,
    ages: Sequence[int] = MILESTONE_AGES,
) -> DataFrame:
    """Score the outgoing edges of people at the given ``ages`` using inline lookup tables.

    ``bonds`` maps each relationship of interest to a bond type, and ``points`` maps each bond type to a score.
    The three lookup tables are built from these arguments, so they are small enough to broadcast. Edges are
    pre-aggregated per source before the join with ``people`` to avoid skew from high-degree vertices.
    """
    bond_lookup = broadcast(from_rows(spark, bonds))
    points_lookup = broadcast(from_tuples(spark, points, ["bond", "points"]))
    age_lookup = broadcast(from_values(spark, ages, "age"))
    return (
        read_table(spark, data_dir, "edges")
        .join(bond_lookup, "relationship")
        .groupBy(col("src").alias("id"), "bond")
        .count()
        .join(
            read_table(spark, data_dir, "people").join(age_lookup, "age", "left_semi"),
            "id",
        )
        .join(points_lookup, "bond")
        .groupBy("age", "bond")
        .agg(
            F.sum("count").alias("n_edges"),
            F.sum(col("count") * col("points")).alias("points"),
        )
    )


def expression_projection(
    spark: SparkSession, data_dir: str, expressions: Sequence[str] = DELAY_EXPRESSIONS
) -> DataFrame:
    """Project ``stream_lines`` with SQL expressions; by default, compute each line's arrival delay."""
    return read_table(spark, data_dir, "stream_lines").selectExpr(*expressions)


def numbers_doubled_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact sum of the doubled values, using decimals to avoid 64-bit overflow."""
    return read_table(spark, data_dir, "numbers").agg(
        F.sum(to_wide_decimal(col("value")) * 2).alias("total"),
        F.count("value").alias("n_values"),
    )


def numbers_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the even numbers, including duplicates.

    Use ``sources.literals.fetch_values`` to iterate over the result without loading it all into memory.
    """
    return read_table(spark, data_dir, "numbers").filter(is_even("value"))
