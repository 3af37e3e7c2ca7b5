import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.errors import PythonException

from flintwork.llm.piece_merging import should_drop_merge, position_salt
from flintwork.llm.sentence_pieces import DEFAULT_MODEL, PieceModel, decode, encode
from tests.llm.corpus import EDGE_CASE_ROWS, make_document_rows, documents, prose
from tests.support import assert_rows_equal, make_dataframe, get_physical_plan

TEXT_FRAGMENTS = [
    "the",
    "ing",
    "a",
    "e",
    " ",
    "  ",
    "\n",
    "Ａ",
    "\N{GRINNING FACE}",
    "日本",
    "<s>",
    "=",
    "1",
    "\x00",
    "ß",
]
TEXTS = [
    *(
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 40))
        for seed in range(120)
    ),
    *(prose(seed, 30) for seed in range(5)),
    *(piece * 45 for piece in ("  ", "aa", "the", "=-")),
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def encode_locally(model, texts, dropout):
    return model.encode(
        pa.array(texts, pa.string()), np.arange(len(texts), dtype=np.uint64), dropout
    )


def brute_force_bpe_encode(library, text, key, dropout):
    """Encode ``text`` with BPE, rescoring all adjacent symbol pairs before each merge."""
    symbols = list(enumerate(text and f" {text}".replace(" ", "▁")))
    while True:
        candidates = [
            (-library.get_score(piece_id), i)
            for i, ((start, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
            if (piece_id := library.piece_to_id(left + right)) != library.unk_id()
            and not library.is_control(piece_id)
            and not should_drop_merge(position_salt(key, start), piece_id, dropout)
        ]
        if not candidates:
            break
        i = min(candidates)[1]
        symbols[i : i + 2] = [(symbols[i][0], symbols[i][1] + symbols[i + 1][1])]
    pieces_per_symbol = (
        [s] if library.piece_to_id(s) else [f"<0x{byte:02X}>" for byte in s.encode()]
        for _, s in symbols
    )
    return [
        library.piece_to_id(piece) for pieces in pieces_per_symbol for piece in pieces
    ]


def test_tokens_match_sentencepiece_without_dropout(model, library):
    assert encode_locally(model, TEXTS, 0.0).to_pylist() == library.encode(TEXTS)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_encoding_matches_brute_force_and_round_trips(model, library, dropout):
    tokens = encode_locally(model, TEXTS, dropout)
    assert tokens.to_pylist() == [
        brute_force_bpe_encode(library, text, key, dropout)
        for key, text in enumerate(TEXTS)
    ]
    assert (
        model.decode(tokens).to_pylist()
        == [library.decode(ids) for ids in tokens.to_pylist()]
        == TEXTS
    )


def test_chunked_encoding_of_long_text_matches_unchunked(model):
    text = prose(1, 1000) * 120
    assert (
        encode_locally(model, [text], 0.2)[0]
        == encode_locally(model, [text, "another"], 0.2)[0]
    )


def test_merges_are_skipped_at_dropout_rate(model):
    # Each word has exactly one candidate merge, and skipping it adds one token.
    assert len(
        encode_locally(model, [" ".join("a" * 20_000)], 0.1)[0]
    ) == pytest.approx(22_000, abs=150)


def test_edge_case_rows_round_trip(spark, model, library):
    encoded_df = encode(documents(spark, TEXTS[:9], EDGE_CASE_ROWS), model)
    expected = [
        (row[0], row[1] or "") for row in make_document_rows(TEXTS[:9], EDGE_CASE_ROWS)
    ]
    assert_rows_equal(decode(encoded_df, model), expected)
    rows = encoded_df.collect()
    assert_rows_equal(
        [(row.doc_id, library.decode(row.token_ids)) for row in rows], expected
    )
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in rows)
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_tokens_depend_on_seed_and_document_but_not_on_partitioning(spark, model):
    docs_df = documents(spark, [prose(1)] * 4)
    tokens_by_doc = dict(
        encode(docs_df, model, seed=1).select("doc_id", "token_ids").collect()
    )
    assert (
        dict(
            encode(docs_df.repartition(3), model, seed=1)
            .select("doc_id", "token_ids")
            .collect()
        )
        == tokens_by_doc
    )
    other_seed_tokens = [
        row.token_ids for row in encode(docs_df, model, seed=2).collect()
    ]
    assert len(set(map(tuple, [*tokens_by_doc.values(), *other_seed_tokens]))) == 8


def test_decode_handles_null_control_and_invalid_tokens(spark, model, library):
    schema = "doc_id string, token_ids array<bigint>"
    word_id = library.piece_to_id("▁the")
    rows = [
        ("null", None),
        ("control", [1, None, word_id, 2]),
        ("broken", [0, library.piece_to_id("<0xFF>")]),
    ]
    assert_rows_equal(
        decode(make_dataframe(spark, rows, schema), model),
        [("null", ""), ("control", "the"), ("broken", "\ufffd" * 2)],
    )
    with pytest.raises(PythonException, match="token ids must be"):
        decode(make_dataframe(spark, [("foreign", [40_000])], schema), model).collect()


def test_empty_input(spark, model):
    assert decode(encode(documents(spark), model), model).count() == 0
