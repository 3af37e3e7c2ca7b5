import zlib

import numpy as np
import pytest

from flintwork.operators.ml.cross_validation import select_best_penalty
from flintwork.operators.ml.libsvm_classifier import score_files, train_from_files
from tests.support import assert_rows_equal
from tests.test_classification import fit_reference_weights, compute_margins, sigmoid

REG_PARAMS = (0.001, 0.01, 0.1)


def train_from_text(spark, work_dir, text, *train_args):
    work_dir.mkdir(exist_ok=True)
    (work_dir / "train.txt").write_bytes(text.encode())
    return train_from_files(
        spark, str(work_dir / "train.txt"), str(work_dir / "model"), *train_args
    )


def test_cv_losses_and_saved_model_match_reference_solution(spark, tmp_path):
    rng = np.random.default_rng(1)
    features = (rng.normal(size=(240, 3)) * [1, 1000, 0.1]).round(3)
    labels = (rng.random(240) < sigmoid(features @ [2, -0.001, 0])).astype(int)
    lines = [
        f" {label} 1:{a} 2:{b} 2147483647:{c} "
        for label, (a, b, c) in zip(labels, features)
    ]
    folds = np.array([zlib.crc32(line.encode()) % 3 for line in lines])
    skipped_lines = ["", "# note", "-1 1:5", "1 2:1 1:1"]
    text = "".join(
        line + ("\n", "\r", "\r\n")[i % 3]
        for i, line in enumerate(lines + skipped_lines)
    )

    def compute_reference_loss(penalty):
        fold_weights = [
            fit_reference_weights(
                features[folds != fold], labels[folds != fold], penalty
            )
            for fold in range(3)
        ]
        out_of_fold_margins = np.choose(
            folds, [compute_margins(weights, features) for weights in fold_weights]
        )
        return (
            np.logaddexp(0, out_of_fold_margins) - labels * out_of_fold_margins
        ).mean()

    best_penalty = min(REG_PARAMS, key=compute_reference_loss)
    expected = [
        (
            penalty,
            240,
            pytest.approx(compute_reference_loss(penalty), rel=1e-3),
            penalty == best_penalty,
        )
        for penalty in REG_PARAMS
    ]
    assert train_from_text(spark, tmp_path, text, REG_PARAMS, 100).collect() == expected

    (tmp_path / "other.txt").write_text("7 1:0.5 2:-200 9:4\nnot a line\n")
    (scored_row,) = score_files(
        spark, str(tmp_path / "other.txt"), str(tmp_path / "model")
    ).collect()
    expected_margin = compute_margins(
        fit_reference_weights(features, labels, best_penalty), np.array([0.5, -200, 0])
    )
    assert (scored_row.text, scored_row.margin) == (
        "7 1:0.5 2:-200 9:4",
        pytest.approx(expected_margin, abs=0.01),
    )


@pytest.mark.parametrize(
    "text, n_lines",
    [("", 0), ("0 1:1\n", 1), ("0 1:1\n0 1:2\n0 1:3\n1 1:4\n1 1:4\n", 5)],
)
def test_falls_back_to_default_penalty_when_training_set_lacks_a_class(
    spark, tmp_path, text, n_lines
):
    report_df = train_from_text(spark, tmp_path, text, REG_PARAMS)
    assert [dtype for _, dtype in report_df.dtypes] == [
        "double",
        "bigint",
        "double",
        "boolean",
    ]
    assert_rows_equal(
        report_df, [(penalty, n_lines, None, penalty == 0.01) for penalty in REG_PARAMS]
    )
    assert (tmp_path / "model").exists() == bool(n_lines)


def test_selects_larger_penalty_on_tie():
    assert select_best_penalty({0.001: 0.5, 0.1: 0.5, 1.0: 0.6}) == 0.1


def test_scoring_uses_latest_complete_model_version(spark, tmp_path):
    for label in (0, 1):
        train_from_text(spark, tmp_path, f"{label} 1:1\n")
    (tmp_path / "model" / "version-2" / "regression").mkdir(parents=True)
    assert_rows_equal(
        score_files(spark, str(tmp_path / "train.txt"), str(tmp_path / "model")).select(
            "prediction"
        ),
        [(1,)],
    )
