"""From raw documents to training tokens: filter, deduplicate, decontaminate, mask secrets and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the other tables. All stages
but the last preserve the input columns. Null text is treated as empty, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flintwork.llm.decontamination import drop_contaminated
from flintwork.llm.labelled import in_fold
from flintwork.llm.quality_classifier import (
    filter_by_quality_score,
    train_quality_model,
)
from flintwork.llm.secret_scan import mask_secrets
from flintwork.llm.sentence_pieces import PieceModel, encode
from flintwork.llm.simhash import drop_near_duplicates
from flintwork.llm.tables import read_table
from flintwork.storage import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    The classifier is trained on the stored documents, which the labels refer to, excluding the held-out third. If
    there are no labels, all rows are kept.
    """
    labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~in_fold(3, 1))
        .select("doc_id", col("quality").alias("label"))
    )
    model = train_quality_model(read_table(spark, sf_dir, "documents"), labels)
    return filter_by_quality_score(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in each document without dropping any rows."""
    return mask_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with merge dropout, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless``."""
    return encode(docs, PieceModel.load())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secret_scan", remove_secrets),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
