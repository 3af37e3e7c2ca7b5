import numpy as np
import pytest
from pyspark.ml import PipelineModel

from flintwork.operators.ml import centres
from flintwork.plans import clustering, clustering_sql, features, streams, streams_sql
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_dataframe,
    settings,
    read_stored_rows,
    write_tables,
)
from tests.training_data import load_libsvm_matrix, load_point_matrix


def squared_distances(points, others):
    return np.stack([((points - other) ** 2).sum(axis=1) for other in others], axis=1)


def cluster_means(points, clusters):
    return np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in np.unique(clusters)]
    )


def best_cost_of_ten_starts(points, k):
    costs = []
    distinct_points = np.unique(points, axis=0)
    for seed in range(10):
        means = np.random.default_rng(seed).permutation(distinct_points)[:k]
        for _ in range(40):
            means = cluster_means(
                points, squared_distances(points, means).argmin(axis=1)
            )
        costs.append(squared_distances(points, means).min(axis=1).sum())
    return min(costs)


def assert_good_clusters(points, clusters, k, max_cost_ratio):
    distances = squared_distances(points, cluster_means(points, clusters))
    cost = distances[
        np.arange(len(points)), np.unique(clusters, return_inverse=True)[1]
    ].sum()
    assert set(clusters) <= set(range(k))
    assert cost <= max_cost_ratio * best_cost_of_ten_starts(points, k)
    assert distances.min(axis=1).sum() >= 0.995 * cost


def pairwise_silhouettes(points, clusters):
    scores = []
    cluster_masks = {cluster: clusters == cluster for cluster in np.unique(clusters)}
    for distances, own_cluster in zip(squared_distances(points, points), clusters):
        n_other_members = cluster_masks[own_cluster].sum() - 1
        a = distances[cluster_masks[own_cluster]].sum() / max(n_other_members, 1)
        b = min(
            distances[mask].mean()
            for cluster, mask in cluster_masks.items()
            if cluster != own_cluster
        )
        scores.append(0.0 if not n_other_members or a == b else (b - a) / max(a, b))
    return np.array(scores)


def centre_matrix(centres_pdf):
    return centres_pdf.pivot(
        index="cluster", columns="position", values="centre"
    ).to_numpy()


def test_libsvm_kmeans_clusters_and_silhouette(spark, data_dir):
    vectors, labels = load_libsvm_matrix(data_dir)
    result = clustering.libsvm_kmeans(spark, data_dir).toPandas().sort_values("line_id")
    assert result.label.tolist() == labels.tolist()
    assert_good_clusters(vectors, result.cluster.to_numpy(), 2, 1.25)
    expected = pairwise_silhouettes(vectors, result.cluster.to_numpy()).mean()
    assert result.silhouette.unique() == pytest.approx([expected])


def test_exported_cluster_sizes_match_nearest_centre_assignments(spark, data_dir):
    vectors, _ = load_libsvm_matrix(data_dir)
    result = clustering.libsvm_kmeans_centres(spark, data_dir).toPandas()
    assignments = squared_distances(vectors, centre_matrix(result)).argmin(axis=1)
    assert (
        result.groupby("cluster").n_lines.first().tolist()
        == np.bincount(assignments).tolist()
    )
    assert_good_clusters(vectors, assignments, 2, 1.25)


def test_chooses_k_with_highest_silhouette(spark, data_dir):
    vectors, _ = load_libsvm_matrix(data_dir)
    result = clustering.libsvm_kmeans_choose_k(spark, data_dir).toPandas()
    scores = {}
    for k, model in result.groupby("k"):
        distances = squared_distances(vectors, centre_matrix(model))
        scores[k] = pairwise_silhouettes(vectors, distances.argmin(axis=1)).mean()
        assert distances.shape[1] == k
        assert model.cost.unique() == pytest.approx(
            [distances.min(axis=1).sum()], rel=1e-9
        )
        assert model.cost.max() <= 1.5 * best_cost_of_ten_starts(vectors, k)
        assert model.silhouette.unique() == pytest.approx([scores[k]])
    assert list(scores) == [2, 3, 4, 5, 6]
    assert set(result[result.chosen].k) == {max(scores, key=scores.get)}


def test_k_is_capped_at_distinct_vector_count_with_extreme_outliers(spark, tmp_path):
    lines = ["0", "0 1:0", *["0 1:1"] * 5, "0 1:1e3", "0 1:1e6", "0 1:1e9"]
    result_df = clustering.libsvm_kmeans_choose_k(
        spark, write_tables(tmp_path, libsvm_lines=list(enumerate(lines)))
    )
    assert_rows_equal(result_df.groupBy("k").count(), [(2, 2), (3, 3), (4, 4), (5, 5)])


@pytest.mark.parametrize("line, n_centre_rows", [("1 2:0.1", 2), ("1", 0)])
def test_identical_vectors_form_one_cluster_with_null_silhouette(
    spark, tmp_path, line, n_centre_rows
):
    tables_dir = write_tables(tmp_path, libsvm_lines=[(i, line) for i in range(3)])
    assert_rows_equal(
        clustering.libsvm_kmeans(spark, tables_dir),
        [(i, 1.0, 0, None) for i in range(3)],
    )
    assert clustering.libsvm_kmeans_centres(spark, tables_dir).count() == n_centre_rows


def test_silhouette_is_numerically_stable_with_large_feature_values(spark, tmp_path):
    points = np.random.default_rng(1).normal(0, 1, (200, 3)).round(3)
    points[:100, 0] += 8
    points[::2, 1], points[:, 2] = 0, 1.7e9
    lines = [
        "0 " + " ".join(f"{i + 1}:{value}" for i, value in enumerate(point) if value)
        for point in points
    ]
    tables_dir = write_tables(tmp_path, libsvm_lines=list(enumerate(lines)))
    result = (
        clustering.libsvm_kmeans(spark, tables_dir).toPandas().sort_values("line_id")
    )
    assert sorted(result.cluster.value_counts()) == [100, 100]
    expected = pairwise_silhouettes(points, result.cluster.to_numpy()).mean()
    assert result.silhouette[0] == pytest.approx(expected, abs=1e-9)


def test_clusters_are_independent_of_partitioning(spark, tmp_path):
    points = np.random.default_rng(2).uniform(0, 1, (6000, 2))
    tables_dir = write_tables(
        tmp_path,
        libsvm_lines=[(i, f"0 1:{x} 2:{y}") for i, (x, y) in enumerate(points)],
    )
    expected = clustering.libsvm_kmeans(spark, tables_dir, k=5).collect()
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert_rows_equal(clustering.libsvm_kmeans(spark, tables_dir, k=5), expected)


def test_outliers_missed_by_uniform_sampling_get_their_own_clusters(spark, tmp_path):
    values = [*np.random.default_rng(3).normal(0, 1, 30_000), 1e4, 1e8]
    (tmp_path / "train.txt").write_text("".join(f"0 1:{value}\n" for value in values))
    centres_df = clustering.libsvm_kmeans_centres(spark, "", str(tmp_path), k=3)
    assert sorted(row.n_lines for row in centres_df.collect()) == [1, 1, 30_000]


def test_clustering_supports_large_feature_indices(spark, tmp_path):
    def write_input(index):
        lines = [(1, f"0 {index}:8"), (2, f"0 {index}:9"), (3, "0 1:1")]
        return write_tables(tmp_path / str(index), libsvm_lines=lines)

    first, second, third = (
        clustering.libsvm_kmeans(spark, write_input(2**31 - 1))
        .orderBy("line_id")
        .collect()
    )
    assert first.cluster == second.cluster != third.cluster
    centres_df = clustering.libsvm_kmeans_centres(spark, write_input(2**24 + 1))
    assert_rows_equal(
        centres_df.where("centre != 0").drop("cluster"), [(0, 1.0, 1), (2**24, 8.5, 2)]
    )


def test_embedding_clusters(spark, data_dir):
    rows = read_stored_rows(data_dir, "embeddings", "vec_id", "embedding")
    embeddings = {i: np.array(vector or [], dtype=float) for i, vector in rows}
    valid_embeddings = {
        i: vector
        for i, vector in sorted(embeddings.items())
        if np.isfinite(vector).sum() == len(vector) == 64
    }
    result = (
        clustering.embedding_kmeans(spark, data_dir).toPandas().sort_values("vec_id")
    )
    assert result.vec_id.tolist() == list(valid_embeddings)
    assert_good_clusters(
        np.array(list(valid_embeddings.values())), result.cluster.to_numpy(), 10, 1.05
    )


def test_scaled_kmeans_clusters_points_and_saves_reusable_model(
    spark, data_dir, tmp_path
):
    points, _ = load_point_matrix(data_dir)
    scaled_points = points / points.std(axis=0, ddof=1)
    model_path = str(tmp_path / "model")
    result = (
        clustering.scaled_kmeans(spark, data_dir, model_path=model_path)
        .toPandas()
        .sort_values("row_id")
    )
    assert result[["scaled1", "scaled2"]].to_numpy() == pytest.approx(scaled_points)
    assert_good_clusters(scaled_points, result.cluster.to_numpy(), 2, 1.25)

    predictions_df = PipelineModel.load(model_path).transform(
        make_dataframe(spark, points[:50].tolist(), "feature1 double, feature2 double")
    )
    assert [row.cluster for row in predictions_df.collect()] == result.cluster.tolist()[
        :50
    ]


@pytest.mark.parametrize("seed", range(3))
def test_kmeans_avoids_local_minimum_with_extreme_outliers(spark, tmp_path, seed):
    points = np.random.default_rng(seed).normal(5, 2, (2000, 2))
    points[:3] = 150
    tables_dir = write_tables(
        tmp_path, feature_rows=[(i, *point, None) for i, point in enumerate(points)]
    )
    result = (
        clustering.scaled_kmeans(spark, tables_dir).toPandas().sort_values("row_id")
    )
    assert sorted(result.cluster.value_counts()) == [3, 1997]


def lloyd_from_label_means(data_dir):
    points, labels = load_point_matrix(data_dir)
    points, has_label = points / points.std(axis=0, ddof=1), ~np.isnan(labels)
    means = cluster_means(points[has_label], labels[has_label])
    for _ in range(20):
        assignments = squared_distances(points, means).argmin(axis=1)
        prev_means = means
        means = np.array(
            [
                points[assignments == i].mean(axis=0) if i in assignments else prev_mean
                for i, prev_mean in enumerate(prev_means)
            ]
        )
        if np.linalg.norm(means - prev_means, axis=1).max() <= 1e-4:
            break
    sizes = np.bincount(
        squared_distances(points, means).argmin(axis=1), minlength=len(means)
    )
    return zip(
        np.unique(labels[has_label]).astype(int).tolist(),
        *means.T.tolist(),
        sizes.tolist(),
    )


def test_refinement_matches_lloyds_algorithm(spark, data_dir):
    assert_rows_equal(
        clustering.kmeans_from_given_centres(spark, data_dir),
        lloyd_from_label_means(data_dir),
    )


def test_identical_points_break_ties_by_lowest_centre_id_and_score_zero(
    spark, tmp_path
):
    tables_dir = write_tables(
        tmp_path, feature_rows=[(i, 0.1, 0.7, 5 + i % 2) for i in range(22)]
    )
    assert_rows_equal(
        clustering.nearest_centre_assignment(spark, tables_dir),
        [(i, 5, 0.0) for i in range(22)],
    )
    assert_rows_equal(
        clustering.kmeans_from_given_centres(spark, tables_dir),
        [(5, 0.0, 0.0, 22), (6, 0.0, 0.0, 0)],
    )
    assert_rows_equal(
        clustering.silhouette_by_label(spark, tables_dir),
        [(5, 11, 0.0, 0.0), (6, 11, 0.0, 0.0)],
    )


def test_silhouette_matches_pairwise_reference(spark, data_dir):
    points, labels = load_point_matrix(data_dir)
    points, labels = points[~np.isnan(labels)], labels[~np.isnan(labels)].astype(int)
    scores = pairwise_silhouettes(points, labels)
    expected = [
        (
            int(label),
            int((labels == label).sum()),
            scores[labels == label].mean(),
            scores.mean(),
        )
        for label in np.unique(labels)
    ]
    assert_rows_equal(clustering.silhouette_by_label(spark, data_dir), expected)


def test_silhouette_is_null_for_single_label(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, feature_rows=[(1, 0.0, 0.0, 3), (2, 1.0, 1.0, 3), (3, 5.0, 5.0, None)]
    )
    assert_rows_equal(
        clustering.silhouette_by_label(spark, tables_dir), [(3, 2, None, None)]
    )


def test_handles_more_centres_than_per_pass_limit(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(centres, "CENTRES_PER_PASS", 2)
    monkeypatch.setattr(centres, "UNROLLED_CENTRES", 1)
    assignments_df = clustering.nearest_centre_assignment(spark, awkward_dir)
    assert_matches_sql(
        assignments_df, clustering_sql.NEAREST_CENTRE_ASSIGNMENT, awkward_dir
    )
    silhouettes_df = clustering.silhouette_by_label(spark, awkward_dir)
    assert_matches_sql(silhouettes_df, clustering_sql.SILHOUETTE_BY_LABEL, awkward_dir)
    assert_matches_sql(
        streams.stream_cluster_sizes(spark, awkward_dir),
        streams_sql.STREAM_CLUSTER_SIZES,
        awkward_dir,
    )
    assert_rows_equal(
        clustering.kmeans_from_given_centres(spark, awkward_dir),
        lloyd_from_label_means(awkward_dir),
    )


def test_constant_features_and_single_rows_scale_to_zero(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        people=[("a", None, 30, 170)],
        libsvm_lines=[(i, "1 1:0.1") for i in range(11)],
    )
    assert_rows_equal(
        features.features_assemble_scale(spark, tables_dir),
        [("a", 0, 170.0, 0.0), ("a", 1, 30.0, 0.0)],
    )
    assert_rows_equal(
        features.libsvm_scale(spark, tables_dir), [(i, 0, 0.0) for i in range(11)]
    )
