"""Model-based quality filtering with a sparse rule ensemble over text features.

Scores depend only on the text. Scoring is a single projection, with no shuffle and no Python on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, inline, log, struct, xxhash64

from flintwork.functions.evaluation import with_pushdown_barrier
from flintwork.llm.columns import let, sanitize_text, unique_column_name
from flintwork.llm.labelled import sample_examples
from flintwork.llm.rule_ensemble import RuleEnsemble
from flintwork.llm.text_statistics import safe_ratio, text_counts
from flintwork.sizing import repartition_if_small


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    penalty: float = 1e-3,
) -> RuleEnsemble:
    """Train a classifier on the ``text`` of ``docs``, using ``labels`` (``doc_id`` and ``label``: 1 good, 0 bad).

    Uses at most ``max_examples`` labelled documents and ignores duplicate rows. With no labels, the model scores
    every document 0.5.
    """
    sampled_labels = sample_examples(docs, labels, max_examples)
    labelled_docs = repartition_if_small(docs.select("doc_id", "text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = labelled_docs.select(
        "doc_id", "label", inline(array(text_features(sanitize_text())))
    ).distinct()
    # One doc_id can map to many distinct texts, so reapply the limit after the join.
    sample = (
        examples.orderBy(xxhash64(*examples.columns))
        .limit(max_examples)
        .drop("doc_id")
        .toArrow()
    )
    features = {name: sample[name].to_numpy() for name in sample.column_names}
    return RuleEnsemble.fit(features, features.pop("label"), penalty=penalty)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of good quality, for every row, including empty texts."""
    texts = repartition_if_small(docs.select("doc_id", "text"))
    with_features = texts.select(
        "doc_id", with_pushdown_barrier(statistics=text_features(sanitize_text()))
    )
    return with_features.select(
        "doc_id", model.probability(col("statistics")).alias("score")
    )


def filter_by_quality_score(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
    features_col = unique_column_name(docs, "statistics")
    with_features = repartition_if_small(docs).select(
        "*", with_pushdown_barrier(**{features_col: text_features(sanitize_text())})
    )
    return with_features.filter(model.probability(col(features_col)) >= threshold).drop(
        features_col
    )


def text_features(text: Column) -> Column:
    """Build the struct of text features used by the rule ensemble."""

    def build_features(counts: Column) -> Column:
        features = {
            "words": counts.n_words.cast("double"),
            "word_length": safe_ratio(counts.word_chars, counts.n_words),
            "words_per_line": safe_ratio(counts.n_words, counts.n_lines),
            "distinct_word_share": safe_ratio(counts.n_distinct_words, counts.n_words),
            # Herdan's C: unlike the type-token ratio, it barely decreases with text length.
            "vocabulary_richness": log(counts.n_distinct_words + 2)
            / log(counts.n_words + 2),
            "repeated_word_share": safe_ratio(counts.n_repeat_words, counts.n_words),
            "repeated_line_share": safe_ratio(counts.n_dup_lines, counts.n_lines),
            "capital_share": safe_ratio(counts.n_capitals, counts.word_chars),
            "digit_share": safe_ratio(counts.n_digits, counts.word_chars),
            "punctuation_share": safe_ratio(counts.n_punctuation, counts.word_chars),
            "symbols_per_word": safe_ratio(counts.n_symbols, counts.n_words),
        }
        return struct(*[value.alias(name) for name, value in features.items()])

    return let(text_counts(text), build_features)
