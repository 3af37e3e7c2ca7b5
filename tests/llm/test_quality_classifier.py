import numpy as np
import pytest
from pyspark.sql.functions import struct

from flintwork.llm.labelled import get_valid_labels
from flintwork.llm.quality_classifier import (
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from flintwork.llm.rule_ensemble import RuleEnsemble, evaluate_rule, fit_lasso_logistic
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows_equal, make_dataframe, get_physical_plan

LABELS_SCHEMA = "doc_id bigint, label int"


def test_rule_ensemble_learns_interaction_and_spark_scores_match_numpy(spark):
    features = np.random.default_rng(1).random((4, 3000))
    labels = (((features[0] > 0.6) & (features[1] < 0.5)) | (features[2] > 0.9)).astype(
        int
    )
    model = RuleEnsemble.fit(dict(zip("abcd", features[:, :2000])), labels[:2000])
    held_out = dict(zip("abcd", features[:, 2000:]))
    margins = model.intercept + sum(
        weight * evaluate_rule(rule, held_out) for rule, weight in model.weights.items()
    )
    assert ((margins > 0) == labels[2000:]).mean() > 0.98
    assert len(model.weights) < 30 and " and " in str(model)
    held_out_df = make_dataframe(
        spark, features[:, 2000:].T.tolist(), "a double, b double, c double, d double"
    )
    spark_scores = [
        score
        for (score,) in held_out_df.select(model.probability(struct(*"abcd"))).collect()
    ]
    assert spark_scores == pytest.approx(1 / (1 + np.exp(-margins)))


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(2)
    features = rng.random((12, 2000)) < 0.4
    labels = (rng.logistic(size=2000) < 2.0 * features[0] - 1.5 * features[1]).astype(
        int
    )
    intercept, weights = fit_lasso_logistic(list(features), labels, 0.02)
    gradient = (
        features @ (1 / (1 + np.exp(-intercept - weights @ features)) - labels) / 2000
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-0.02, 0.02], abs=5e-4)
        and np.abs(gradient[2:]).max() <= 0.02
    )


def test_rejects_unlabelled_low_quality_documents_and_scores_edge_cases(spark):
    # Every fourth text is deliberately corrupted.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:9] * 70,
    ]
    texts = [
        prose(i, 40 + i) if i % 4 else corruptions[i % 3](prose(i)) for i in range(240)
    ]
    docs_df = documents(spark, texts, EDGE_CASE_ROWS)
    labels_df = make_dataframe(
        spark,
        [*((i, int(i % 4 > 0)) for i in range(180)), (9007, 1), (777, 0)],
        LABELS_SCHEMA,
    )
    model = train_quality_model(docs_df, labels_df, max_examples=150)
    assert model == train_quality_model(
        docs_df.repartition(5), labels_df.repartition(2), max_examples=150
    )

    scores_df = score_quality(docs_df, model)
    assert not [
        node for node in ("Python", "Exchange") if node in get_physical_plan(scores_df)
    ]
    rows = scores_df.collect()
    assert len(rows) == docs_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(
        (row.score >= 0.5) == (row.doc_id % 4 > 0)
        for row in rows
        if row.doc_id in range(240)
    )
    assert_rows_equal(
        filter_by_quality_score(docs_df, model),
        [doc for doc, row in zip(docs_df.collect(), rows) if row.score >= 0.5],
    )


def test_drops_invalid_and_conflicting_labels(spark):
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    assert_rows_equal(
        get_valid_labels(make_dataframe(spark, labels, LABELS_SCHEMA)), [(1, 1), (5, 0)]
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, ["a", "b"])
    model = train_quality_model(docs_df, make_dataframe(spark, labels, LABELS_SCHEMA))
    assert_rows_equal(score_quality(docs_df, model), [(0, score), (1, score)])
    assert score_quality(documents(spark), model).count() == 0
