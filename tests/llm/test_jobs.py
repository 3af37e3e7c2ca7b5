import hashlib
import re
import zlib

import pytest

from flintwork.llm import __main__ as command_line
from flintwork.llm import jobs, jobs_sql
from tests.support import assert_matches_sql, read_stored_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.contamination_report, jobs_sql.CONTAMINATION_REPORT_SQL),
        (jobs.url_verdicts, jobs_sql.URL_VERDICTS_SQL),
    ],
    ids=["contamination", "urls"],
)
def test_results_match_reference_sql(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sql, sample_dir)


@pytest.mark.parametrize(
    "job, label, folds, fold, accuracy",
    [
        (jobs.quality_scores, "quality", 3, 1, 0.98),
        (jobs.toxicity_scores, "toxic", 5, 0, 0.95),
    ],
    ids=["quality", "toxicity"],
)
def test_accuracy_on_held_out_documents(
    spark, sample_dir, job, label, folds, fold, accuracy
):
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", label))
    rows = job(spark, sample_dir).collect()
    assert len(rows) == len(read_stored_rows(sample_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) >= accuracy * len(correct)


@pytest.mark.parametrize("job", [jobs.personal_data_report, jobs.secrets_report])
def test_span_reports_are_consistent(spark, sample_dir, job):
    rows = job(spark, sample_dir).collect()
    base_only_rows = [
        row for row in rows if row.spans and sum(row[1:-2]) == len(row.spans.split(","))
    ]
    assert base_only_rows and all(
        hashlib.sha256(row.spans.encode()).hexdigest() == row.base_sha256
        for row in base_only_rows
    )
    assert sum(not row.spans for row in rows) > 0.9 * len(rows)


def test_tokenization_is_lossless_for_all_documents(spark, sample_dir):
    rows = jobs.dropout_tokens(spark, sample_dir).select("lossless").collect()
    assert rows == [(True,)] * len(read_stored_rows(sample_dir, "documents", "doc_id"))


def test_simhash_groups_exact_duplicates(spark, sample_dir):
    groups = {
        row.doc_id: row for row in jobs.simhash_groups(spark, sample_dir).collect()
    }
    first_id_by_text = {}
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        assert re.fullmatch("[0-9a-f]{16}", groups[doc_id].fingerprint)
        assert (
            groups[doc_id].component_id
            == groups[first_id_by_text.setdefault(text, doc_id)].component_id
            <= doc_id
        )


def test_outliers_match_low_quality_labels(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = [
        row
        for row in jobs.quality_outliers(spark, sample_dir).collect()
        if row.doc_id in labels
    ]
    correct = [row.kept == labels[row.doc_id] for row in rows if not row.base_failed]
    assert sum(correct) >= 0.98 * len(correct)


def test_page_texts_cli_removes_footers_and_scripts(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        [
            "page_texts",
            "--tables",
            sample_dir,
            "--save",
            str(tmp_path / "texts.parquet"),
        ]
    )
    texts = read_stored_rows(str(tmp_path), "texts", "text")
    assert len(texts) == len(read_stored_rows(sample_dir, "pages", "page_id"))
    assert all(text and "©" not in text and "track(" not in text for (text,) in texts)
