"""Cluster assignment, refinement and scoring for points stored in plain numeric columns.

A centre is a ``cluster`` ID and a ``point``. Centres are embedded in the query plan as literals, which avoids a
shuffle or join of the points. Each pass embeds at most ``CENTRES_PER_PASS``; more centres require additional passes.
"""

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_min,
    avg,
    col,
    count,
    from_json,
    greatest,
    least,
    lit,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from flintwork.storage import materialize, persisted

CENTRE_TYPE = (
    "struct<cluster: int, point: array<double>, n_rows: bigint, spread: double>"
)
CENTRES_PER_PASS = 10_000
# Up to this many centres are compared in generated code, which is several times faster than a loop.
UNROLLED_CENTRES = 8


class Centres:
    """A table of centres, computed once and kept on the driver if it fits in one pass, otherwise in shared storage."""

    def __init__(self, table: DataFrame):
        head = table.limit(CENTRES_PER_PASS + 1).toArrow()
        if head.num_rows <= CENTRES_PER_PASS:
            self.table = table.sparkSession.createDataFrame(head)
            self._held = head.to_pylist()
        else:
            self.table, self._held = materialize(table), None

    def __iter__(self) -> Iterator[dict]:
        return (
            map(Row.asDict, self.table.toLocalIterator())
            if self._held is None
            else iter(self._held)
        )


def compute_group_centres(
    points: DataFrame, feature_cols: Sequence[str], group: str
) -> Centres:
    """Compute the centre, ``n_rows`` and ``spread`` for each non-null value of the integer column ``group``.

    The spread is the mean squared distance of the group's points from their centre.
    """

    def is_non_constant(name: str) -> Column:
        return F.min(name) < F.max(name)

    # Use constant values directly instead of averaging, so identical points match their centre exactly.
    means = [
        when(is_non_constant(name), avg(name)).otherwise(F.min(name))
        for name in feature_cols
    ]
    total_variance = sum(
        when(is_non_constant(name), var_pop(name)).otherwise(0.0)
        for name in feature_cols
    )
    return Centres(
        points.filter(col(group).isNotNull())
        .groupBy(col(group).alias("cluster"))
        .agg(
            array(*means).alias("point"),
            count("*").alias("n_rows"),
            total_variance.alias("spread"),
        )
    )


def assign(
    points: DataFrame, feature_cols: Sequence[str], centres: Centres
) -> DataFrame:
    """Add the nearest centre's ``cluster`` (lowest on ties) and ``sq_distance``. Empty if there are no centres."""

    def build_candidate(centre: Column) -> Column:
        return struct(
            _squared_distance(feature_cols, centre).alias("sq_distance"),
            centre["cluster"].alias("cluster"),
        )

    nearest = _min_over_centres(points, centres, {"_nearest": build_candidate})
    return nearest.select(*points.columns, "_nearest.cluster", "_nearest.sq_distance")


def refine(
    points: DataFrame,
    feature_cols: Sequence[str],
    centres: Centres,
    iterations: int = 20,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Run Lloyd's k-means from the given centres, so the result does not depend on partitioning.

    Stops once no centre moves more than ``tolerance``. An empty cluster keeps its previous centre. Returns
    each ``cluster`` with its final ``point`` and the number of points assigned to it, ``n_rows``.
    """
    # The centres are unioned with the points so that a single aggregation also covers empty clusters.
    previous_point = any_value("point", ignoreNulls=True)
    n_rows = count(feature_cols[0])
    updated_point = when(n_rows > 0, array(*map(avg, feature_cols))).otherwise(
        previous_point
    )

    def group_by_cluster(df: DataFrame, current_centres: Centres) -> GroupedData:
        assigned = assign(df.select(*feature_cols), feature_cols, current_centres)
        return assigned.unionByName(
            current_centres.table, allowMissingColumns=True
        ).groupBy("cluster")

    with persisted(points.select(*feature_cols)) as cached:
        for _ in range(iterations):
            centres = Centres(
                group_by_cluster(cached, centres).agg(
                    updated_point.alias("point"), previous_point.alias("previous")
                )
            )
            if all(
                math.dist(centre["point"], centre["previous"]) <= tolerance
                for centre in centres
            ):
                break
    return group_by_cluster(points, centres).agg(
        previous_point.alias("point"), n_rows.alias("n_rows")
    )


def silhouette_by_group(
    points: DataFrame, feature_cols: Sequence[str], group: str
) -> DataFrame:
    """Return ``n_rows`` and the mean squared-Euclidean ``silhouette`` per group, with the ``overall`` mean.

    The mean squared distance to a group's points is the squared distance to its centre plus its spread, so
    the score is exact without computing pairwise distances. Scores are null if there is only one group.
    """

    def mean_sq_distance(centre: Column) -> Column:
        return _squared_distance(feature_cols, centre) + centre["spread"]

    def intra_cluster_distance(centre: Column) -> Column:
        mean_excluding_self = try_divide(
            mean_sq_distance(centre) * centre["n_rows"], centre["n_rows"] - 1
        )
        return when(centre["cluster"] == col(group), mean_excluding_self)

    def inter_cluster_distance(centre: Column) -> Column:
        return when(centre["cluster"] != col(group), mean_sq_distance(centre))

    labelled_points = points.select(group, *feature_cols).filter(col(group).isNotNull())
    centres = compute_group_centres(labelled_points, feature_cols, group)
    intra_dist = col("_own")
    inter_dist = col("_other")
    score = (
        when(inter_dist.isNull(), None)
        .when(intra_dist.isNull() | (intra_dist == inter_dist), 0.0)
        .otherwise((inter_dist - intra_dist) / greatest(intra_dist, inter_dist))
    )
    scores = materialize(
        _min_over_centres(
            labelled_points,
            centres,
            {"_own": intra_cluster_distance, "_other": inter_cluster_distance},
        )
        .groupBy(group)
        .agg(count("*").alias("n_rows"), avg(score).alias("silhouette"))
    )
    overall = scores.agg(F.sum(col("silhouette") * col("n_rows")) / F.sum("n_rows"))
    return scores.withColumn("overall", overall.scalar())


def _min_over_centres(
    points: DataFrame,
    centres: Centres,
    score_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Add one column per score function, holding its minimum non-null value over all centres."""
    pages = batched(centres, CENTRES_PER_PASS)
    first_page = next(pages, ())
    points = points.withColumns(
        {name: _min_in_page(first_page, score) for name, score in score_fns.items()}
    )
    for page in pages:
        running_mins = {
            name: least(name, _min_in_page(page, score))
            for name, score in score_fns.items()
        }
        points = materialize(points).withColumns(running_mins)
    return points if first_page else points.filter(lit(False))


def _min_in_page(page: Sequence[dict], score: Callable[[Column], Column]) -> Column:
    centre_array = from_json(lit(json.dumps(page)), f"array<{CENTRE_TYPE}>")
    if 0 < len(page) <= UNROLLED_CENTRES:
        return array_min(array(*[score(centre_array[i]) for i in range(len(page))]))
    return array_min(transform(centre_array, score))


def _squared_distance(feature_cols: Sequence[str], centre: Column) -> Column:
    diffs = [col(name) - centre["point"][i] for i, name in enumerate(feature_cols)]
    return sum(diff * diff for diff in diffs)
