"""The insults in these tests are made-up words."""

import math
from collections import defaultdict

import numpy as np
import pytest

from flintwork.llm.ftrl import FtrlConfig
from flintwork.llm.toxicity import feature_slots, score_toxicity, train_toxicity_model
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows_equal, make_dataframe, get_physical_plan

LABELS_SCHEMA = "doc_id bigint, label int"


def test_ftrl_updates_match_published_algorithm():
    alpha, beta, l1, l2 = hyperparams = (0.3, 1.0, 0.5, 0.1)
    rng = np.random.default_rng(1)
    z = defaultdict(float)
    n = defaultdict(float)
    state = np.zeros((2, 20))

    def weight(i):
        return (
            0.0
            if abs(z[i]) <= l1
            else -(z[i] - math.copysign(l1, z[i]))
            / ((beta + math.sqrt(n[i])) / alpha + l2)
        )

    for _ in range(300):
        slots, values = rng.choice(20, 5, replace=False), rng.random(5)
        label = int(0 in slots)
        FtrlConfig(*hyperparams).learn(*state, slots, values, label)
        probability = 1 / (
            1 + math.exp(-sum(weight(i) * x for i, x in zip(slots, values)))
        )
        for i, x in zip(slots, values):
            gradient = (probability - label) * x
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / alpha * weight(i)
            n[i] += gradient**2
    assert FtrlConfig(*hyperparams).weights(*state) == pytest.approx(
        [weight(i) for i in range(20)]
    )


def test_features_are_unigrams_bigrams_and_skip_grams():
    assert [
        len(feature_slots(text)) for text in ("", "a", "a b", "a b c", "A, a; a a")
    ] == [1, 2, 4, 7, 4]
    assert (
        len(np.intersect1d(feature_slots("you big oaf"), feature_slots("You old oaf!")))
        == 4
    )


def test_sharded_training_learns_words_and_phrases(spark):
    # "go" and "boil" are toxic only together and in this order, regardless of the word between them.
    suffixes = ["zorp", "go {} boil", "boil {} go", "go {}", "{} boil", ""]
    texts = [f"{prose(i, 25)} {suffixes[i % 6].format(f'w{i}')}" for i in range(1500)]
    docs_df = documents(spark, [*texts, f"{prose(1, 3000)} zorp"], EDGE_CASE_ROWS)
    labels_df = make_dataframe(
        spark,
        [*((i, int(i % 6 < 2)) for i in range(1200)), (9001, 0), (9007, 0), (5, None)],
        LABELS_SCHEMA,
    )
    model = train_toxicity_model(docs_df, labels_df, shard_size=600)
    assert len(model.slots) < 100

    scores_df = score_toxicity(docs_df, model)
    rows = scores_df.collect()
    assert len(rows) == docs_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(
        (row.score >= 0.5) == (row.doc_id % 6 < 2)
        for row in rows
        if row.doc_id in range(1200, 1501)
    )
    assert "Exchange" not in get_physical_plan(scores_df)


def test_detects_unseen_variant_of_known_insult(spark):
    texts = [f"{prose(i, 9)} {f'zorpel{i}' * (i % 2)}" for i in range(200)]
    model = train_toxicity_model(
        documents(spark, texts),
        make_dataframe(spark, [(i, i % 2) for i in range(200)], LABELS_SCHEMA),
    )
    scores_df = score_toxicity(
        documents(spark, ["the Zorpelling", "the zorbling"]), model
    )
    assert_rows_equal(
        scores_df.selectExpr("doc_id", "score >= 0.5"), [(0, True), (1, False)]
    )


def test_model_is_independent_of_partitioning_and_duplicate_rows(spark):
    docs_df = documents(
        spark, [f"{prose(i, 9)} {'zorp' * (i % 2)}" for i in range(200)]
    )
    labels_df = make_dataframe(spark, [(i, i % 2) for i in range(200)], LABELS_SCHEMA)
    first_model, second_model = (
        train_toxicity_model(df, labels_df, epochs=2, shard_size=70)
        for df in (docs_df, docs_df.union(docs_df).repartition(3))
    )
    assert (
        first_model.slots.tolist() == second_model.slots.tolist()
        and first_model.values == pytest.approx(second_model.values)
    )


def test_empty_labels_and_documents(spark):
    model = train_toxicity_model(
        documents(spark), make_dataframe(spark, [], LABELS_SCHEMA), epochs=1
    )
    assert_rows_equal(score_toxicity(documents(spark, ["a"]), model), [(0, 0.5)])
    assert score_toxicity(documents(spark), model).collect() == []
