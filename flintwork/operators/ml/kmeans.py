"""K-means and silhouette scoring on a vector column, with results that do not depend on partitioning.

Spark ML samples its initial centres per partition and does not accept custom ones, and a single sample can miss
distant outliers. This module initialises by clustering a small weighted sample. Rows are sampled by a seeded hash of
their ID, favouring those far from the current centres. One run of Lloyd's algorithm over all rows then refines the
initial centres. Multiple values of k share every pass, and tasks shuffle only per-cluster sums.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    lit,
    shiftrightunsigned,
    unwrap_udt,
    xxhash64,
)

from flintwork.operators.ml.points import Points
from flintwork.operators.ml.scaling import assemble_and_scale

SAMPLE_ROWS, SAMPLE_ROWS_PER_CLUSTER = 2048, 40
# Resampling continues while it halves the cost, which can happen with outliers at several orders of magnitude.
MAX_SAMPLES = 8
N_INIT = 4


@dataclass(frozen=True)
class TrainingConfig:
    """K-means settings. Training stops after ``iterations`` or when the relative cost drop is within ``tolerance``."""

    seed: int = 1
    iterations: int = 20
    tolerance: float = 1e-4


@dataclass(frozen=True)
class Clustering:
    """Cluster centres, with the count, mean and sum of squared distances of the points assigned to each."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray

    @classmethod
    def of(cls, centres: np.ndarray, totals: np.ndarray) -> "Clustering":
        sizes = totals[:, :1]
        costs = totals[:, 1]
        sums = totals[:, 2:]
        return cls(
            centres,
            sizes[:, 0],
            np.nan_to_num(np.divide(sums, sizes, centres.copy(), where=sizes > 0)),
            costs,
        )

    @property
    def cost(self) -> float:
        return float(self.costs.sum())

    @property
    def savings(self) -> np.ndarray:
        """The cost reduction from moving each centre to its cluster mean."""
        return self.sizes * ((self.means - self.centres) ** 2).sum(axis=1)

    def is_settled(self, config: TrainingConfig) -> bool:
        return self.cost == 0 or self.savings.sum() <= config.tolerance * self.cost


def fit(
    df: DataFrame,
    key: str,
    k_values: Sequence[int],
    config: TrainingConfig = TrainingConfig(),
    features_col: str = "features",
) -> list[Clustering]:
    """Fit one clustering per k on a non-empty ``df``. Returns fewer than k centres if distinct vectors are too few."""
    sample_size = max(SAMPLE_ROWS, SAMPLE_ROWS_PER_CLUSTER * max(k_values))
    reference = None
    for _ in range(MAX_SAMPLES):
        sample, weights = _priority_sample(
            df, key, features_col, sample_size, config.seed, reference
        )
        clusterings = _evaluate_models(
            df,
            features_col,
            [_cluster_sample(sample, weights, k, config) for k in k_values],
        )
        finest = clusterings[int(np.argmax(k_values))]
        if (
            sample.count < sample_size
            or finest.cost == 0
            or (reference is not None and 2 * finest.cost > reference.cost)
        ):
            break
        reference = finest
    for _ in range(config.iterations):
        unconverged = [
            i
            for i, clustering in enumerate(clusterings)
            if not clustering.is_settled(config)
        ]
        if not unconverged:
            break
        for i, updated in zip(
            unconverged,
            _evaluate_models(
                df, features_col, [clusterings[i].means for i in unconverged]
            ),
        ):
            clusterings[i] = updated
    return clusterings


def find_nearest_centre(features_col: str, centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to each vector, choosing the lowest on ties."""

    @arrow_udf("int")
    def assign_clusters(vectors: pa.Array) -> pa.Array:
        return pa.array(
            Points.of(vectors).squared_distances(centres).argmin(axis=0), pa.int32()
        )

    return assign_clusters(unwrap_udt(features_col))


def compute_silhouettes(
    df: DataFrame, clusterings: Sequence[Clustering], features_col: str = "features"
) -> list[float | None]:
    """Return the mean squared-Euclidean silhouette of each clustering, or ``None`` if all rows are in one cluster.

    The mean squared distance to a cluster's points is the squared distance to their mean plus their total variance,
    so no pairwise distances are needed.
    """

    def sum_silhouettes(points: Points, clustering: Clustering) -> np.ndarray:
        labels = points.squared_distances(clustering.centres).argmin(axis=0)
        point_indices = np.arange(points.count)
        variances = np.maximum(clustering.costs - clustering.savings, 0) / np.maximum(
            clustering.sizes, 1
        )
        distances = points.squared_distances(clustering.means) + variances[:, None]
        intra_dist = (
            distances[labels, point_indices]
            * clustering.sizes[labels]
            / np.maximum(clustering.sizes[labels] - 1, 1)
        )
        distances[labels, point_indices] = distances[clustering.sizes == 0] = np.inf
        inter_dist = distances.min(axis=0)
        is_nonzero = (clustering.sizes[labels] > 1) & (intra_dist != inter_dist)
        return (
            (inter_dist - intra_dist)[is_nonzero]
            / np.maximum(intra_dist, inter_dist)[is_nonzero]
        ).sum()

    scorable = [
        i
        for i, clustering in enumerate(clusterings)
        if np.count_nonzero(clustering.sizes) > 1
    ]
    sums = _sum_over_batches(
        df,
        features_col,
        lambda points: np.array(
            [sum_silhouettes(points, clusterings[i]) for i in scorable]
        ),
        len(scorable),
    )
    scores = {
        i: float(total / clusterings[i].sizes.sum()) for i, total in zip(scorable, sums)
    }
    return [scores.get(i) for i in range(len(clusterings))]


class NearestCentre(
    Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """A pipeline stage that adds a ``cluster`` column and supports ML persistence."""

    centres = Param(Params._dummy(), "centres", "the coordinates of each centre")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "cluster",
            find_nearest_centre(
                self.getFeaturesCol(), np.array(self.getOrDefault(self.centres))
            ),
        )


class SeededKMeans(Estimator):
    """A pipeline estimator that wraps ``fit`` for a single k."""

    def __init__(
        self,
        key: str,
        k: int,
        config: TrainingConfig = TrainingConfig(),
        features_col: str = "features",
    ):
        super().__init__()
        self.key = key
        self.k = k
        self.training = config
        self.features = features_col

    def _fit(self, dataset: DataFrame) -> NearestCentre:
        (clustering,) = fit(dataset, self.key, [self.k], self.training, self.features)
        model = NearestCentre()
        model.set(model.centres, clustering.centres.tolist())
        model.set(model.featuresCol, self.features)
        return model


def fit_scaled_kmeans(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    k: int,
    config: TrainingConfig = TrainingConfig(),
) -> PipelineModel:
    """Fit a pipeline that assembles numeric columns, scales them and clusters the scaled points."""
    stages = [
        *assemble_and_scale(feature_cols).getStages(),
        SeededKMeans(key, k, config, "scaled"),
    ]
    return Pipeline(stages=stages).fit(df)


def _sum_over_batches(
    df: DataFrame,
    features_col: str,
    batch_fn: Callable[[Points], np.ndarray],
    length: int,
) -> np.ndarray:
    """Sum the output of ``batch_fn`` over all batches. Tasks emit only non-zero entries for Spark to aggregate."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtotal = sum(
            (batch_fn(Points.of(batch[0])) for batch in batches), np.zeros(length)
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(subtotal), "value": subtotal[subtotal != 0]}
        )

    total = np.zeros(length)
    if length:
        partial_sums = df.select(unwrap_udt(features_col).alias("vector")).mapInArrow(
            sum_partition, "cell bigint, value double"
        )
        indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
        total[indices.to_numpy()] = values.to_numpy()
    return total


def _compute_cluster_totals(
    points: Points, centres: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return one row per centre with the total weight, cost and vector sum of its assigned points."""
    distances = points.squared_distances(centres)
    labels, k = distances.argmin(axis=0), len(centres)
    costs = distances.min(axis=0) * (1 if weights is None else weights)
    return np.column_stack(
        [
            np.bincount(labels, weights, k),
            np.bincount(labels, costs, k),
            points.sums(labels, k, weights),
        ]
    )


def _evaluate_models(
    df: DataFrame, features_col: str, models: Sequence[np.ndarray]
) -> list[Clustering]:
    """Compute cluster statistics for each set of centres in a single pass over ``df``."""
    end_offsets = np.cumsum([len(centres) for centres in models])
    width = models[0].shape[1] + 2

    def compute_batch_totals(points: Points) -> np.ndarray:
        return np.concatenate(
            [_compute_cluster_totals(points, centres) for centres in models]
        ).ravel()

    totals = _sum_over_batches(
        df, features_col, compute_batch_totals, end_offsets[-1] * width
    ).reshape(-1, width)
    return list(map(Clustering.of, models, np.split(totals, end_offsets)))


def _priority_sample(
    df: DataFrame,
    key: str,
    features_col: str,
    sample_size: int,
    seed: int,
    reference: Clustering | None,
) -> tuple[Points, np.ndarray]:
    """Return a priority sample (Duffield et al., 2007) and weights giving the number of rows each point represents.

    Given a ``reference`` clustering, a row's importance is its fraction of the total cost plus 1 / (k * cluster size).
    """

    @arrow_udf("double")
    def compute_importance(vectors: pa.Array) -> pa.Array:
        distances = Points.of(vectors).squared_distances(reference.centres)
        scaled_sizes = (
            len(reference.centres) * reference.sizes[distances.argmin(axis=0)]
        )
        return pa.array(distances.min(axis=0) / reference.cost + 1 / scaled_sizes)

    uniform_hash = (shiftrightunsigned(xxhash64(lit(seed), key), 11) + 1) / 2**53
    vector = unwrap_udt(features_col).alias("vector")
    importance = (
        lit(1 / df.count())
        if reference is None
        else compute_importance.asNondeterministic()(vector)
    )
    candidates = df.select(vector, importance.alias("importance"), key).withColumn(
        "priority", col("importance") / uniform_hash
    )
    # Each cluster has about twice the sample size above this priority, or all its rows, so tasks can drop the rest.
    min_priority = 1 / (
        2 * sample_size * (1 if reference is None else len(reference.centres))
    )
    sampled = (
        candidates.filter(col("priority") >= min_priority)
        .orderBy(desc("priority"), key)
        .limit(sample_size + 1)
    )
    table = sampled.toArrow()
    threshold = (
        table["priority"][sample_size].as_py() if len(table) > sample_size else 0.0
    )
    weights = np.maximum(threshold / table["importance"][:sample_size].to_numpy(), 1)
    return Points.of(table["vector"][:sample_size].combine_chunks()), weights


def _cluster_sample(
    points: Points, weights: np.ndarray, k: int, config: TrainingConfig
) -> np.ndarray:
    """Cluster the weighted sample in memory ``N_INIT`` times and return the lowest-cost centres."""
    rng, runs = np.random.default_rng(config.seed), []
    for _ in range(N_INIT):
        centres = _init_kmeans_plus_plus(points, weights, k, rng)
        for _ in range(config.iterations + 1):
            clustering = Clustering.of(
                centres, _compute_cluster_totals(points, centres, weights)
            )
            if clustering.is_settled(config):
                break
            centres = clustering.means
        runs.append(clustering)
    return min(runs, key=lambda run: run.cost).centres


def _init_kmeans_plus_plus(
    points: Points, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise centres with greedy k-means++, picking the best of a few candidates sampled in proportion to cost."""
    centres = [points.row(rng.choice(points.count, p=weights / weights.sum()))]
    costs = weights * points.squared_distances(centres)[0]
    while len(centres) < k and costs.any():
        candidates = [
            points.row(i) for i in rng.choice(points.count, 4, p=costs / costs.sum())
        ]
        candidate_costs = np.minimum(
            costs, weights * points.squared_distances(candidates)
        )
        best = candidate_costs.sum(axis=1).argmin()
        centres.append(candidates[best])
        costs = candidate_costs[best]
    return np.array(centres)
