"""Tests for PII detection and masking. All names, addresses and numbers are fictitious."""

import hashlib
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql.functions import col

from flintwork.llm import spans
from flintwork.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    mask_personal_data,
    train_span_classifier,
)
from flintwork.llm.personal_data_labelers import BASE_KINDS, candidates
from tests.llm.corpus import EDGE_CASE_ROWS, make_document_rows, documents, prose
from tests.support import assert_rows_equal

TEXT_FRAGMENTS = [
    *"aé@@..",
    "b.c",
    "-",
    " ",
    "+",
    "(",
    "1",
    "25",
    "256",
    "0",
    "1.2.",
    "4242 ",
    "424242424242",
]
RANDOM_TEXTS = [
    "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=30)) for seed in range(3000)
]
PII_CASES = {
    "Please call (212) 555-0147 after six.": [("phone", "(212) 555-0147")],
    "It was signed by Maria Garcia today.": [("name", "Maria Garcia")],
    "Dear Thomas Quillon, thank you.": [("name", "Thomas Quillon")],
    "Her SSN is 219-09-9999.": [("ssn", "219-09-9999")],
    "Pay to DE89 3704 0044 0532 0130 00 soon.": [
        ("iban", "DE89 3704 0044 0532 0130 00")
    ],
    "He lives at 12 Maple Street now.": [("address", "12 Maple Street")],
    "She was born on 1984-03-09.": [("birthdate", "1984-03-09")],
    "Write to kim [at] example [dot] com please.": [
        ("email", "kim [at] example [dot] com")
    ],
    "From peña.7@example.org today.": [
        ("email", "peña.7@example.org"),
        ("email", "a.7@example.org"),
    ],
}
NON_PII_TEXTS = [
    "Released on 2020-01-02 as version 300.1.2.3 under the General Public License.",
    "Your order 1234567890123456 has shipped from New York.",
    "Kettle Kettle Kettle. The Long Winter ended at 12:30:45.",
]


def is_luhn_valid(digits):
    return (
        sum(
            int(c)
            for i, d in enumerate(reversed(digits))
            for c in str(int(d) * (1 + i % 2))
        )
        % 10
        == 0
    )


def brute_force_pii_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = [
        (m.start(), i, m.end())
        for i, (pattern, is_valid) in enumerate(rules)
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return [(BASE_KINDS[i], start, end) for start, i, end in sorted(matches)]


def test_base_spans_match_brute_force():
    assert {
        kind for text in RANDOM_TEXTS for kind, _, _ in brute_force_pii_spans(text)
    } == set(BASE_KINDS)
    for text in RANDOM_TEXTS:
        assert sorted(span[:3] for span in candidates(text) if span.base) == sorted(
            brute_force_pii_spans(text)
        ), text


@pytest.mark.parametrize(
    "piece", ["a", "1", "1 ", "a@", "@a.", "+1", "0", "Aa", "a:", "(at)"]
)
def test_pathological_text_takes_linear_time(piece):
    start_time = time.process_time()
    list(candidates(piece * 200_000 + ".1.1.1"))
    assert time.process_time() - start_time < 20


def test_span_summaries_handle_edge_cases(spark):
    expected = []
    for doc_id, text, *_ in make_document_rows(RANDOM_TEXTS[:200], EDGE_CASE_ROWS):
        base_spans = brute_force_pii_spans(text or "")
        digest = hashlib.sha256(
            ",".join(
                f"{kind}:{start}:{end}" for kind, start, end in base_spans
            ).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *[sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS],
                digest,
            )
        )
    pii_df = find_personal_data(documents(spark, RANDOM_TEXTS[:200], EDGE_CASE_ROWS))
    assert_rows_equal(
        pii_df.select("doc_id", *spans.summarize_spans(col("spans"), BASE_KINDS)).drop(
            "spans"
        ),
        expected,
    )


@pytest.mark.parametrize("harmless_copies", [1, 400])
def test_classifier_detects_pii_without_false_positives(spark, harmless_copies):
    texts = [
        *PII_CASES,
        *(
            f"{prose(i, 9)} {text}"
            for i in range(harmless_copies)
            for text in NON_PII_TEXTS
        ),
    ]
    for doc_id, detected_spans in find_personal_data(documents(spark, texts)).collect():
        text = texts[doc_id]
        assert [
            (span.kind, text[span.start : span.end]) for span in detected_spans
        ] == PII_CASES.get(text, [])


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.3, 1, -1)
    votes = np.where(
        rng.random((40_000, 5)) < true_reliabilities, true_labels, -true_labels
    ) * (rng.random((40_000, 5)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts, np.zeros(len(counts), bool))[
        0
    ] == pytest.approx(true_reliabilities, abs=0.015)


def test_masking_preserves_other_columns_and_rows(spark):
    docs_df = documents(
        spark, ["Mail é a@example.com or call 212-555-0147."], EDGE_CASE_ROWS
    )
    expected_df = documents(spark, ["Mail é [EMAIL] or call [PHONE]."], EDGE_CASE_ROWS)
    masked_df = mask_personal_data(docs_df, train_span_classifier(docs_df))
    assert_rows_equal(masked_df, expected_df.collect())


def test_handles_empty_input_and_no_candidates(spark):
    assert find_personal_data(documents(spark)).count() == 0
    assert_rows_equal(find_personal_data(documents(spark, ["nothing here"])), [(0, [])])
