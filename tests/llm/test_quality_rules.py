import random
import re
from collections import Counter

import numpy as np
import pytest

from flintwork.llm.quality_rules import REPORTED_COUNTS, evaluate_quality
from flintwork.llm.robust_covariance import chi_square_quantile, fit_mcd
from flintwork.llm.text_statistics import text_counts
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import (
    assert_rows_equal,
    evaluate_column_function,
    make_dataframe,
    get_physical_plan,
)


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_counts_match_brute_force(spark):
    fragments = [
        "a ",
        "a ",
        "b ",
        "\n",
        "\r\n",
        "\t",
        "<#",
        "\N{GRINNING FACE}",
        "\N{NO-BREAK SPACE}",
        "a b a b a b ",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 50))
        for seed in range(300)
    ]
    counts = evaluate_column_function(spark, text_counts, texts)
    assert [tuple(row[name] for name in REPORTED_COUNTS) for row in counts] == list(
        map(brute_force, texts)
    )


def test_chi_square_quantiles():
    assert [
        chi_square_quantile(0.975, 1),
        chi_square_quantile(0.999, 7),
    ] == pytest.approx([5.0239, 24.3219], abs=1e-3)


def test_mcd_is_robust_to_twenty_percent_outliers_and_identical_points(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    covariance = np.array([[4.0, 1.8, 0], [1.8, 1.0, 0], [0, 0, 0.25]])
    inliers = rng.multivariate_normal([1, -2, 3], covariance, 4000)
    points_by_scope = {
        "clean": inliers,
        "tainted": [*inliers, *rng.normal(30, 0.1, (1000, 3))],
        "equal": np.ones((9, 3)),
    }
    rows = [
        (scope, list(point))
        for scope, points in points_by_scope.items()
        for point in points
    ]
    estimates_df = fit_mcd(
        make_dataframe(spark, rows, "scope string, x array<double>"), [0.01] * 3
    )
    estimates = {row.scope: row for row in estimates_df.collect()}
    assert np.linalg.inv(
        np.reshape(estimates["clean"].precision, (3, 3))
    ) == pytest.approx(covariance, rel=0.1, abs=0.06)
    assert estimates["tainted"].centre == pytest.approx([1, -2, 3], abs=0.1)
    assert estimates["equal"].centre == pytest.approx([1, 1, 1])
    assert estimates["equal"].precision == pytest.approx(
        (np.eye(3) * 1e4).ravel(), abs=1e-3
    )


def test_detects_outliers_per_source(spark):
    # All-uppercase text is normal for the synthetic "telex" source but an outlier in other sources.
    rows = [(i, prose(i, 100 + i), "en", "web", 0) for i in range(150)]
    rows += [(200 + i, prose(i, 100 + i).upper(), "de", "telex", 0) for i in range(60)]
    rows += [
        (300, prose(1).upper(), "en", "web", 0),
        (301, prose(2).replace(" ", " | "), "en", "tiny", 0),
    ]
    rows += [(302, "spam " * 99, "en", "web", 0), *EDGE_CASE_ROWS]
    result_df = evaluate_quality(documents(spark, rows=rows))
    assert "Python" not in get_physical_plan(result_df)
    results = result_df.collect()
    assert_rows_equal(
        [row[:6] for row in results],
        [(row[0], *brute_force(row[1] or "")) for row in rows],
    )
    assert {row.doc_id for row in results if row.base_failed} == {
        302,
        9001,
        9002,
        9003,
        None,
        9006,
        -9009,
    }
    assert {row.doc_id for row in results if row.kept} == {
        *range(150),
        *range(200, 260),
        9007,
        None,
    }
    scopes = {row.doc_id: row.scope for row in results}
    assert (scopes[200], scopes[301], scopes[9002]) == (
        '["de","telex"]',
        '["en"]',
        "[]",
    )


def test_skips_outlier_detection_with_too_few_documents(spark):
    result_df = evaluate_quality(documents(spark, [prose(1), "short"]))
    assert_rows_equal(
        result_df.select("kept", "distance"), [(True, None), (False, None)]
    )
    assert evaluate_quality(documents(spark)).count() == 0
