import random
import re

import pytest
from pyspark.sql.functions import size

from flintwork.llm import decontamination
from flintwork.llm.decontamination import (
    drop_contaminated,
    measure_contamination,
    winnow,
)
from flintwork.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_rows,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, evaluate_column_function, make_dataframe


def benchmark(spark, items):
    return with_conflicting_columns(make_dataframe(spark, items, SCHEMAS["benchmark"]))


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, text, *_ in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_ids - {None}
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


def test_contamination_matches_brute_force_for_all_ngram_lengths(spark):
    # A two-word vocabulary produces many repeated n-grams, ties and near matches.
    rng = random.Random(1)
    items = [
        (i, " ".join(rng.choices(["ab", "É"], k=length)))
        for i, length in enumerate([*range(3, 16), 30, 40])
    ]
    items += [
        (20, "Solo!"),
        (21, "x y"),
        (21, "x y"),
        (22, None),
        (23, " ?! "),
        (None, "no id"),
        (24, "ab " * 50),
    ]
    texts = [
        ", ".join(rng.choices(["AB", "É"], k=rng.randrange(70))) for _ in range(80)
    ]
    texts += [
        "solo",
        "X-Y and no id",
        "é " * 20,
        "ab " * 300,
        *(text or "" for _, text in items),
    ]
    result_df = measure_contamination(
        documents(spark, texts, EDGE_CASE_ROWS), benchmark(spark, items)
    )
    assert_rows_equal(
        result_df,
        brute_force_contamination(make_document_rows(texts, EDGE_CASE_ROWS), items),
    )


def test_saturated_prefilter_and_skew_do_not_affect_results(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(decontamination, "SIEVE_BITS", 0)
    items = [(i, prose(1000 + i, 40)) for i in range(20)]
    texts = [f"{prose(i, 30)} {items[0][1] if i % 3 else ''}" for i in range(60)]
    result_df = measure_contamination(documents(spark, texts), benchmark(spark, items))
    assert_rows_equal(
        result_df, brute_force_contamination(make_document_rows(texts), items)
    )


def test_long_fully_contaminated_document(spark):
    item = prose(1, 40)
    result_df = measure_contamination(
        documents(spark, [f"{item} " * 10_000]), benchmark(spark, [(7, item)])
    )
    assert_rows_equal(result_df, [(0, 400_000, 400_000, [7], True)])


def test_winnowing_keeps_a_quarter_of_the_hashes(spark):
    (num_fingerprints,) = evaluate_column_function(
        spark,
        lambda words: size(winnow(words, 13)),
        [prose(1, 8000).split()],
        "array<string>",
    )
    assert num_fingerprints == pytest.approx(2000, rel=0.1)


def test_drops_documents_with_at_least_five_percent_contamination(spark):
    benchmark_text = prose(50, 13)
    docs_df = documents(
        spark,
        [f"{benchmark_text} {prose(1, 247)}", f"{benchmark_text} {prose(1, 248)}"],
        EDGE_CASE_ROWS,
    )
    clean_df = drop_contaminated(
        docs_df,
        benchmark(spark, [(1, benchmark_text), (2, prose(9007)), (3, prose(9004))]),
    )
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df,
        [
            row
            for row in docs_df.collect()
            if row.doc_id != 0 and row.text not in (prose(9007), prose(9004))
        ],
    )


def test_empty_tables(spark):
    assert_rows_equal(
        measure_contamination(documents(spark, ["a b"]), benchmark(spark, [])),
        [(0, 2, 0, [], False)],
    )
    assert (
        measure_contamination(
            documents(spark), benchmark(spark, [(1, prose(1))])
        ).count()
        == 0
    )
