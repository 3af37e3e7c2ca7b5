"""All keys, tokens and passwords in these tests are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest

from flintwork.llm.secret_scan import (
    BASE_KINDS,
    CHARACTER_CLASSES,
    mask_secrets,
    max_window_entropy,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_document_rows, documents
from tests.support import assert_rows_equal, evaluate_column_function, get_physical_plan


def made_up_key(seed, length=32, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def brute_force_secret_spans(text):
    rules = [
        (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), i, match.end())
        for i, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(BASE_KINDS[i], start, end) for start, i, end in sorted(matches)]


def test_base_findings_match_reference_regexes(spark):
    parts = [
        "ToKen",
        "to\N{KELVIN SIGN}en",
        "api_key",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "Z9" * 4,
        "0af1" * 3,
        "\U0001f600",
    ]
    texts = ["".join(random.Random(seed).choices(parts, k=25)) for seed in range(400)]
    expected = [
        (row[0], brute_force_secret_spans(row[1] or ""))
        for row in make_document_rows(texts, EDGE_CASE_ROWS)
    ]
    assert {span[0] for _, spans in expected for span in spans} == set(BASE_KINDS)
    scanned_df = scan_secrets(documents(spark, texts, EDGE_CASE_ROWS))
    assert_rows_equal(
        [
            (i, [span[:3] for span in spans if span.base])
            for i, spans in scanned_df.collect()
        ],
        expected,
    )
    assert not [
        node for node in ("Python", "Exchange") if node in get_physical_plan(scanned_df)
    ]


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.name
)
def test_incremental_window_entropy_matches_brute_force(spark, characters):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    width = characters.window
    runs = [
        made_up_key(seed, width + seed, characters.alphabet[: 1 + seed * 3])
        for seed in range(40)
    ]
    expected = [
        max(entropy(run[i : i + width]) for i in range(len(run) - width + 1))
        for run in runs
    ]
    assert evaluate_column_function(
        spark, lambda run: max_window_entropy(run, characters), runs
    ) == pytest.approx(expected, abs=1e-9)


def test_detects_random_keys_even_with_low_entropy_padding(spark):
    padded_key = "A" * 300 + made_up_key(1) + "A" * 300
    keys = [
        *map(made_up_key, range(100)),
        padded_key,
        made_up_key(2, 32, "0123456789ABCDEF"),
    ]
    rows = scan_secrets(documents(spark, [f"é {key}." for key in keys])).collect()
    assert [[span[:3] for span in row.spans] for row in rows] == [
        [("entropy", 2, 2 + len(key))] for key in keys
    ]


def test_allow_list_suppresses_only_entropy_findings(spark):
    non_secrets = [
        "3f2b8c1e-9d47-4a60-b5e3-7c1a0f9e2d84",
        f"sha256-{made_up_key(3, 43)}",
        string.ascii_lowercase,
        "quickBrownFoxJumpsOverTheLazyDog",
        "docs/quick-brown/v2/fox_jumps/XMLReader",
    ]
    docs_df = documents(spark, [*non_secrets, "password = example123"])
    assert [len(row.spans) for row in scan_secrets(docs_df).collect()] == [
        0,
        0,
        0,
        0,
        0,
        1,
    ]
    assert all(row.spans for row in scan_secrets(docs_df, allow_list=()).collect())


def test_masking_changes_only_secrets_and_text_length(spark):
    hex_key = made_up_key(4, 40, "0123456789abcdef")
    raw_texts = [
        f'é token = "{hex_key}", {made_up_key(5)}',
        "secret: hunter22\n" * 5000,
    ]
    masked_texts = ['é token = "[REDACTED]", [REDACTED]', "secret: [REDACTED]\n" * 5000]
    assert_rows_equal(
        mask_secrets(documents(spark, raw_texts, EDGE_CASE_ROWS)),
        documents(spark, masked_texts, EDGE_CASE_ROWS).collect(),
    )


def test_empty_input(spark):
    assert (
        scan_secrets(documents(spark)).collect()
        == mask_secrets(documents(spark)).collect()
        == []
    )
