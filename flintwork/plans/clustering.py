"""Jobs that fit or evaluate clusterings of ``libsvm_lines``, ``feature_rows`` and ``embeddings``.

If ``path`` is given, the LIBSVM jobs read text files from that path instead of the table.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, forall, lit, posexplode

from flintwork.functions.numbers import is_finite
from flintwork.operators.ml import centres, kmeans
from flintwork.operators.ml.kmeans import TrainingConfig
from flintwork.operators.ml.scaling import ColumnScaling
from flintwork.plans.inputs import POINT_FEATURES, LibsvmVectors, read_valid_points
from flintwork.sources.literals import empty_table
from flintwork.sources.tables import read_table


def libsvm_kmeans(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    k: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Fit k-means on the LIBSVM lines and return each line's cluster with the overall silhouette score."""
    vectors = LibsvmVectors.load(spark, data_dir, path)
    if not vectors.n_lines:
        return empty_table(
            spark, "line_id bigint, label double, cluster int, silhouette double"
        )
    (model,) = kmeans.fit(vectors.rows, "line_id", [k], TrainingConfig(seed))
    score = (
        lit(kmeans.compute_silhouettes(vectors.rows, [model])[0])
        .cast("double")
        .alias("silhouette")
    )
    return vectors.rows.select(
        "line_id",
        "label",
        kmeans.find_nearest_centre("features", model.centres).alias("cluster"),
        score,
    )


def libsvm_kmeans_centres(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    k: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Fit k-means on the LIBSVM lines and return the cluster centres and sizes."""
    vectors = LibsvmVectors.load(spark, data_dir, path)
    if not vectors.n_lines:
        return empty_table(
            spark, "cluster int, position int, centre double, n_lines bigint"
        )
    (model,) = kmeans.fit(vectors.rows, "line_id", [k], TrainingConfig(seed))
    sizes = lit(model.sizes.tolist()).cast("array<bigint>")
    return _build_centre_table(vectors, model).withColumn(
        "n_lines", sizes[col("cluster")]
    )


def libsvm_kmeans_choose_k(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    ks: Sequence[int] = (2, 3, 4, 5, 6),
    seed: int = 1,
) -> DataFrame:
    """Fit k-means for each k in ``ks`` and flag the model with the best silhouette score as ``chosen``.

    All models share the same passes over the data. Any k above the number of distinct vectors is omitted.
    """
    schema = "k int, cluster int, position int, centre double, cost double, silhouette double, chosen boolean"
    report = empty_table(spark, schema)
    vectors = LibsvmVectors.load(spark, data_dir, path)
    models = (
        kmeans.fit(vectors.rows, "line_id", ks, TrainingConfig(seed))
        if vectors.n_lines
        else []
    )
    candidates = {k: model for k, model in zip(ks, models) if len(model.centres) == k}
    scores = dict(
        zip(
            candidates,
            kmeans.compute_silhouettes(vectors.rows, list(candidates.values())),
        )
    )
    best_k = min(
        scores, key=lambda k: (scores[k] is None, -(scores[k] or 0), k), default=None
    )
    for k, model in candidates.items():
        metrics = lit(model.cost), lit(scores[k]), lit(k == best_k)
        report = report.union(
            _build_centre_table(vectors, model).select(lit(k), "*", *metrics)
        )
    return report


def embedding_kmeans(
    spark: SparkSession, data_dir: str, k: int = 10, seed: int = 1, dimensions: int = 64
) -> DataFrame:
    """Cluster the dense embeddings that have exactly ``dimensions`` values, all of them finite."""
    has_expected_size = array_size("embedding") == dimensions
    points = (
        read_table(spark, data_dir, "embeddings")
        .filter(has_expected_size & forall("embedding", is_finite))
        .select("vec_id", array_to_vector("embedding").alias("features"))
    )
    if points.isEmpty():
        return empty_table(spark, "vec_id bigint, cluster int")
    return (
        kmeans.SeededKMeans("vec_id", k, TrainingConfig(seed))
        .fit(points)
        .transform(points)
        .select("vec_id", "cluster")
    )


def scaled_kmeans(
    spark: SparkSession,
    data_dir: str,
    k: int = 2,
    seed: int = 1,
    model_path: str | None = None,
) -> DataFrame:
    """Assemble, scale and cluster the features in one pipeline, so the result is independent of their units.

    If ``model_path`` is given, the fitted model is saved there and can be loaded with ``PipelineModel.load``.
    """
    points = read_valid_points(spark, data_dir)
    if points.isEmpty():
        return empty_table(
            spark, "row_id bigint, scaled1 double, scaled2 double, cluster int"
        )
    model = kmeans.fit_scaled_kmeans(
        points, "row_id", POINT_FEATURES, k, TrainingConfig(seed)
    )
    if model_path is not None:
        model.save(model_path)
    scaled = vector_to_array("scaled")
    return model.transform(points).select(
        "row_id", scaled[0].alias("scaled1"), scaled[1].alias("scaled2"), "cluster"
    )


def nearest_centre_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every scaled point, labelled or not, to the nearest label centroid."""
    points = _read_scaled_points(spark, data_dir)
    label_centres = centres.compute_group_centres(points, POINT_FEATURES, "label")
    return centres.assign(points, POINT_FEATURES, label_centres).select(
        "row_id", "cluster", "sq_distance"
    )


def kmeans_from_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means initialized from the label centroids, so the clusters do not depend on the data layout."""
    points = _read_scaled_points(spark, data_dir)
    refined = centres.refine(
        points,
        POINT_FEATURES,
        centres.compute_group_centres(points, POINT_FEATURES, "label"),
    )
    return refined.select(
        "cluster",
        col("point")[0].alias("centre1"),
        col("point")[1].alias("centre2"),
        "n_rows",
    )


def silhouette_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label and overall silhouette scores on the unscaled points, treating labels as clusters."""
    return centres.silhouette_by_group(
        read_valid_points(spark, data_dir), POINT_FEATURES, "label"
    )


def _build_centre_table(vectors: LibsvmVectors, model: kmeans.Clustering) -> DataFrame:
    positions = vectors.index.all_positions(vectors.rows.sparkSession, model.centres)
    coordinates = positions.select(
        "position", posexplode("values").alias("cluster", "centre")
    )
    return coordinates.select("cluster", "position", "centre")


def _read_scaled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    points = read_valid_points(spark, data_dir)
    return ColumnScaling.fit(points, POINT_FEATURES).apply(points)
