import numpy as np
import pytest

from flintwork.operators.ml import logistic
from flintwork.plans import classification, streams
from flintwork.plans.inputs import LibsvmVectors
from tests.support import assert_rows_equal, write_tables
from tests.training_data import load_libsvm_matrix, load_point_matrix

PENALTY = 0.01


def load_binary_training_set(data_dir):
    vectors, labels = load_libsvm_matrix(data_dir)
    return vectors[np.isin(labels, [0, 1])], labels[np.isin(labels, [0, 1])]


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def compute_margins(weights, vectors):
    return weights[0] + vectors @ weights[1:]


def objective(weights, vectors, labels):
    loss = np.logaddexp(
        0, compute_margins(weights, vectors)
    ) - labels * compute_margins(weights, vectors)
    return (
        loss.mean()
        + PENALTY / 2 * ((weights[1:] * vectors.std(axis=0, ddof=1)) ** 2).sum()
    )


def fit_reference_weights(vectors, labels, penalty=PENALTY):
    """Return the intercept and weights that minimise the objective, using Newton's method."""
    is_trainable = np.append(True, np.ptp(vectors, axis=0) > 0)
    design = np.c_[np.ones(len(vectors)), vectors][:, is_trainable]
    ridge = penalty * design.var(axis=0, ddof=1)
    weights = np.zeros(len(is_trainable))
    for _ in range(30):
        probabilities = sigmoid(design @ weights[is_trainable])
        gradient = (
            design.T @ (probabilities - labels) / len(design)
            + ridge * weights[is_trainable]
        )
        hessian = (design.T * probabilities * (1 - probabilities)) @ design / len(
            design
        ) + np.diag(ridge)
        weights[is_trainable] -= np.linalg.solve(hessian, gradient)
    return weights


def compute_reference_probabilities(points, labels, classes):
    """Fit a multinomial logistic regression by gradient descent and return its class probabilities."""
    train_mask = np.isin(labels, classes)
    standardised = (points - points[train_mask].mean(axis=0)) / points[train_mask].std(
        axis=0, ddof=1
    )
    design = np.c_[np.ones(len(points)), standardised]
    one_hot_labels = labels[train_mask, None] == np.array(classes)
    weights = np.zeros((3, len(classes)))
    for _ in range(3000):
        probabilities = np.exp(design @ weights)
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        weights[1:] -= PENALTY * weights[1:]
        weights -= (
            design[train_mask].T
            @ (probabilities[train_mask] - one_hot_labels)
            / train_mask.sum()
        )
    return probabilities


def test_scores_are_close_to_reference_model(spark, data_dir):
    vectors, labels = load_binary_training_set(data_dir)
    result = (
        classification.libsvm_logistic(spark, data_dir)
        .toPandas()
        .sort_values("line_id")
    )
    assert result.label.tolist() == labels.tolist()
    expected = sigmoid(compute_margins(fit_reference_weights(vectors, labels), vectors))
    assert result.probability.to_numpy() == pytest.approx(expected, abs=0.03)
    assert result.probability.to_numpy() == pytest.approx(
        sigmoid(result.margin.to_numpy())
    )
    assert (result.prediction == (result.probability > 0.5)).all()


def test_exported_weights_nearly_minimise_the_objective(spark, data_dir):
    vectors, labels = load_binary_training_set(data_dir)
    result = (
        classification.libsvm_logistic_coefficients(spark, data_dir)
        .toPandas()
        .sort_values("position")
    )
    weights = result.weight.to_numpy()
    assert result.position.tolist() == list(range(-1, vectors.shape[1]))
    assert objective(weights, vectors, labels) <= 1.005 * objective(
        fit_reference_weights(vectors, labels), vectors, labels
    )
    assert not weights[1:][np.ptp(vectors, axis=0) == 0].any()


def test_confusion_matrix_counts(spark, sample_dir):
    vectors, labels = load_binary_training_set(sample_dir)
    predictions = compute_margins(fit_reference_weights(vectors, labels), vectors) > 0
    result_df = classification.libsvm_logistic_confusion(spark, sample_dir)
    counts = {(row.label, row.prediction): row.n_lines for row in result_df.collect()}
    expected = {
        (a, b): ((labels == a) & (predictions == b)).sum()
        for a in (0, 1)
        for b in (0, 1)
    }
    assert counts == pytest.approx(expected, abs=0.01 * len(labels))
    assert [counts[label, 0] + counts[label, 1] for label in (0, 1)] == [
        (labels == label).sum() for label in (0, 1)
    ]


def test_classifier_beats_majority_baseline_on_holdout_set(spark, sample_dir):
    train_df, holdout_df = logistic.filter_binary_labels(
        LibsvmVectors.load(spark, sample_dir).rows
    ).randomSplit([3.0, 1.0], 1)
    result = (
        logistic.score_binary(logistic.fit_binary(train_df), holdout_df)
        .select("label", "prediction")
        .toPandas()
    )
    baseline_accuracy = result.label.value_counts(normalize=True).max()
    assert (result.label == result.prediction).mean() > baseline_accuracy + 0.1


def test_stream_scores_every_valid_line_with_one_model(spark, data_dir):
    result = (
        streams.stream_logistic_scoring(spark, data_dir)
        .toPandas()
        .sort_values("line_id")
    )
    expected = sigmoid(
        compute_margins(
            fit_reference_weights(*load_binary_training_set(data_dir)),
            load_libsvm_matrix(data_dir)[0],
        )
    )
    assert result.line_id.is_unique
    assert result.probability.to_numpy() == pytest.approx(expected, abs=0.03)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_always_predicts_that_class(spark, tmp_path, label):
    tables_dir = write_tables(
        tmp_path, libsvm_lines=[(1, f"{label} 1:1"), (2, f"{label} 2:5"), (3, "7 1:2")]
    )
    scored_df = classification.libsvm_logistic(spark, tables_dir).select(
        "line_id", "probability", "prediction"
    )
    assert_rows_equal(scored_df, [(1, float(label), label), (2, float(label), label)])


@pytest.mark.parametrize(
    "pairs", ["", " 1:3"], ids=["no features", "a constant feature"]
)
def test_probability_equals_class_prior_for_identical_vectors(spark, tmp_path, pairs):
    tables_dir = write_tables(
        tmp_path,
        libsvm_lines=[(i, f"{label}{pairs}") for i, label in enumerate([1, 1, 1, 0])],
    )
    scored_df = classification.libsvm_logistic(spark, tables_dir)
    assert [row.probability for row in scored_df.collect()] == pytest.approx([0.75] * 4)


def test_max_feature_index_gives_same_results_as_small_index(spark, tmp_path):
    def write_input(index):
        lines = [f"1 1:1 {index}:2", "0 1:2", f"1 {index}:1", "0 1:1", f"7 {index}:3"]
        return write_tables(tmp_path / str(index), libsvm_lines=list(enumerate(lines)))

    small_index_dir = write_input(2)
    max_index_dir = write_input(2**31 - 1)
    jobs = (
        classification.libsvm_logistic,
        classification.libsvm_logistic_confusion,
        streams.stream_logistic_scoring,
    )
    for job in jobs:
        assert_rows_equal(
            job(spark, max_index_dir), job(spark, small_index_dir).collect()
        )
    expected = dict(
        classification.libsvm_logistic_coefficients(spark, small_index_dir).collect()
    )
    weights_df = classification.libsvm_logistic_coefficients(
        spark, write_input(2**24 + 1)
    )
    assert weights_df.count() == 2**24 + 2
    assert_rows_equal(
        weights_df.where("weight != 0"),
        [(-1, expected[-1]), (0, expected[0]), (2**24, expected[1])],
    )


def test_training_from_file_with_custom_penalty(spark, tmp_path):
    (tmp_path / "train.txt").write_text("1 1:3\n0 1:1\nbroken\n1 1:4\n0\n")

    def fit_weight(penalty):
        return dict(
            classification.libsvm_logistic_coefficients(
                spark, "", str(tmp_path), 50, penalty
            ).collect()
        )[0]

    assert fit_weight(0.01) > 5 * fit_weight(1.0) > 0


def test_partially_saved_model_is_retrained(spark, awkward_dir, tmp_path):
    (tmp_path / "model" / "version-0" / "regression" / "metadata").mkdir(parents=True)
    scored_df = streams.stream_logistic_scoring(spark, awkward_dir, str(tmp_path))
    assert scored_df.count() == len(load_libsvm_matrix(awkward_dir)[1])


def test_multinomial_probabilities_match_reference(spark, data_dir):
    result = (
        classification.multinomial_logistic(spark, data_dir)
        .toPandas()
        .sort_values("row_id")
    )
    probabilities = result[["p0", "p1", "p2"]].to_numpy()
    assert probabilities == pytest.approx(
        compute_reference_probabilities(*load_point_matrix(data_dir), [0, 1, 2]),
        abs=0.03,
    )
    assert result.prediction.tolist() == probabilities.argmax(axis=1).tolist()


@pytest.mark.parametrize("seen", [[0, 2], [1]])
def test_class_without_training_rows_has_zero_probability(spark, tmp_path, seen):
    rows = [
        (i, float(i), float(i * i % 7), [seen[0], seen[-1], None, 9][i // 5])
        for i in range(20)
    ]
    tables_dir = write_tables(tmp_path, feature_rows=rows)
    result = (
        classification.multinomial_logistic(spark, tables_dir)
        .toPandas()
        .sort_values("row_id")
    )
    expected = np.zeros((20, 3))
    expected[:, seen] = compute_reference_probabilities(
        *load_point_matrix(tables_dir), seen
    )
    assert result[["p0", "p1", "p2"]].to_numpy() == pytest.approx(expected, abs=0.03)
    assert set(result.prediction) == set(seen)
