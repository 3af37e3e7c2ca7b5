import random
import re
from itertools import accumulate

from pyspark.sql.functions import col, lit

from flintwork.llm import spans
from flintwork.llm.columns import covered_length, running, sanitize_text
from tests.support import evaluate_column_function, make_dataframe


def test_running_totals(spark):
    arrays = [
        [random.Random(size).randrange(9) + i % 3 for i in range(size)]
        for size in (0, 1, 2, 3, 8, 9, 1025)
    ]
    totals = evaluate_column_function(
        spark, lambda values: running(values, lambda a, b: a + b), arrays, "array<int>"
    )
    assert totals == [list(accumulate(values)) for values in arrays]


def test_covered_length_counts_overlaps_once(spark):
    cases = [[], [(5, 9), (0, 6), (1, 2), (20, 21), (20, 21)]]
    assert evaluate_column_function(
        spark, covered_length, cases, "array<struct<start: int, end: int>>"
    ) == [0, 10]


def test_find_matches_and_redact_use_code_point_offsets(spark):
    texts = [
        "",
        "none",
        "12",
        "\N{GRINNING FACE}1 é22\n333",
        "\N{GRINNING FACE}" * 700 + "4" + "x 56" * 30_000 + ".",
    ]
    matches = evaluate_column_function(
        spark, lambda text: spans.find_matches(text, "[0-9]+"), texts
    )
    assert matches == [
        [(*match.span(), match[0]) for match in re.finditer("[0-9]+", text)]
        for text in texts
    ]
    redacted = evaluate_column_function(
        spark,
        lambda t: spans.redact(t, spans.find_matches(t, "[0-9]+"), lambda _: lit("#")),
        texts,
    )
    assert redacted == [re.sub("[0-9]+", "#", text) for text in texts]


def test_redact_merges_overlapping_spans(spark):
    input_spans = [(6, 7), (1, 4), (2, 3), (3, 5)]
    df = make_dataframe(
        spark,
        [("abcdefghij", input_spans)],
        "t string, s array<struct<start int, end int>>",
    )
    assert (
        df.select(spans.redact(col("t"), col("s"), lambda _: lit("#"))).first()[0]
        == "a#f#hij"
    )


def test_sanitize_text_replaces_invalid_utf8(spark):
    assert (
        spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
        .select(sanitize_text())
        .first()[0]
        == "a\ufffd"
    )
