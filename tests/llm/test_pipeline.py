"""Tests for the corpus pipeline. The documents and the password are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flintwork.llm.sentence_pieces import PieceModel, decode
from flintwork.llm.tables import SCHEMAS
from flintwork.storage import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_document_rows, documents, prose
from tests.support import make_arrow_table, assert_rows_equal

QUESTION = prose(500, 30)


def write_corpus(output_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            make_arrow_table(tables.get(name, []), SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_texts = [prose(i, 90 + i) for i in range(90)]
    low_quality_texts = [prose(100 + i).upper() for i in range(40)]
    injected_texts = [
        clean_texts[0],
        clean_texts[1].replace(" ", "  "),
        f"{prose(200)} {QUESTION}",
        f"{prose(201)} password: hunter22",
    ]
    labels = [(i, int(i < 90), 0) for i in range(120)]
    tables_dir = write_corpus(
        tmp_path,
        documents=make_document_rows(
            [*clean_texts, *low_quality_texts, *injected_texts]
        ),
        labels=labels,
        benchmark=[(1, QUESTION)],
    )
    expected = [*enumerate(clean_texts), (133, f"{prose(201)} password: [REDACTED]")]
    assert_rows_equal(
        decode(corpus_pipeline.run(spark, tables_dir), PieceModel.load()), expected
    )


@pytest.mark.parametrize(
    "rows, survivors", [(EDGE_CASE_ROWS, 7), ([], 0)], ids=["odd rows", "no rows"]
)
def test_filter_stages_preserve_input_schema(spark, tmp_path, rows, survivors):
    docs_df = documents(spark, rows=rows)
    tables_dir = write_corpus(tmp_path, benchmark=[(1, QUESTION), (None, None)])
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, tables_dir))
        assert docs_df.dtypes == input_dtypes
    assert tokenize(spark, docs_df, tables_dir).filter("lossless").count() == survivors
