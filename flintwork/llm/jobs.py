"""Predefined jobs that run each corpus operator over its full source table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lower, lpad, sha2, size, sort_array

from flintwork.llm import personal_data_labelers, secret_scan, sentence_pieces, spans
from flintwork.llm.decontamination import measure_contamination
from flintwork.llm.html_text import extract_main_text
from flintwork.llm.labelled import in_fold
from flintwork.llm.personal_data import find_personal_data
from flintwork.llm.quality_classifier import score_quality, train_quality_model
from flintwork.llm.quality_rules import evaluate_quality
from flintwork.llm.simhash import group_near_duplicates
from flintwork.llm.tables import read_table
from flintwork.llm.toxicity import score_toxicity, train_toxicity_model
from flintwork.llm.url_filter import evaluate_urls
from flintwork.sources.literals import from_tuples

# Allow and block rules for ``url_verdicts``, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def dropout_tokens(
    spark: SparkSession,
    data_dir: str,
    model_file: str | None = None,
    dropout: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document using SentencePiece with BPE dropout, and report whether the text round-trips."""
    model = sentence_pieces.PieceModel.load(model_file)
    return sentence_pieces.encode(
        read_table(spark, data_dir, "documents"), model, dropout, seed
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the base spans, and the offsets of all spans."""
    pii_df = find_personal_data(read_table(spark, data_dir, "documents"))
    return pii_df.select(
        "doc_id",
        *spans.summarize_spans(col("spans"), personal_data_labelers.BASE_KINDS)
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, fixed-threshold checks and outlier checks for its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality. A third of the documents are held out of training for evaluation."""
    return _train_and_score(
        spark, data_dir, "quality", in_fold(3, 1), train_quality_model, score_quality
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of those in known formats, and the offsets of all secrets."""
    secrets_df = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return secrets_df.select(
        "doc_id", *spans.summarize_spans(col("spans"), secret_scan.BASE_KINDS)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups_df = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    overlap_df = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A fifth of the documents are held out of training for evaluation."""
    return _train_and_score(
        spark, data_dir, "toxic", in_fold(5, 0), train_toxicity_model, score_toxicity
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Pages that match no rule are allowed."""
    rules_df = from_tuples(spark, URL_RULES, ["verdict", "host", "path"])
    return evaluate_urls(read_table(spark, data_dir, "pages"), rules_df)


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    label: str,
    held_out: Column,
    train: Callable,
    score: Callable,
) -> DataFrame:
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(label).alias("label"))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score(docs_df, train(docs_df, labels_df)).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )
