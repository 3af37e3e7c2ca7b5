"""Detect personal data (PII) without hand-labelled examples, using weak supervision (Ratner et al., 2016).

1. A single pass over the texts extracts candidate spans, and regex, gazetteer and context labelers vote on each.
2. Spark counts each vote pattern across the corpus. Expectation-maximisation on those counts estimates each
   labeler's reliability per PII kind, and from that the probability that each pattern is PII.
3. These probabilities are the soft labels for a logistic span classifier, which also uses a span's shape and
   context words. It makes the final prediction for all spans except base spans.

Texts are read once and never shuffled. The number of vote patterns is bounded by the labelers, not the corpus size.
"""

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    inline,
    lit,
    upper,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from flintwork.llm import spans
from flintwork.llm.batching import limit_arrow_batch_size
from flintwork.llm.columns import sanitize_text, unique_column_name, with_updated_text
from flintwork.llm.personal_data_labelers import KINDS, LABELERS, Candidate, candidates
from flintwork.sizing import repartition_if_small
from flintwork.storage import materialize

CANDIDATES_SCHEMA = "array<struct<kind string, start int, end int, base boolean, votes array<tinyint>, features array<int>>>"
VOTE_PATTERN_COLUMNS = ["kind", "base", "votes"]
FEATURE_SLOTS = 2**16
MAX_EXAMPLES = 50_000

# Priors for labeler reliability and the positive rate, and their weight as a pseudo-count of spans.
PRIOR_RELIABILITY = 0.9
PRIOR_SHARE = 0.2
PRIOR_WEIGHT = 30
# Clipping bounds, so that no labeler is worse than random or perfect, and no span is PII without a positive vote.
RELIABILITY_RANGE = (0.5, 0.99)
SHARE_RANGE = (0.05, 0.45)


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic classifier with hashed-feature ``weights`` and the estimated ``reliabilities`` by kind and labeler."""

    weights: np.ndarray
    reliabilities: Mapping[str, Mapping[str, float]]

    def accepted(self, candidate_spans: Column, threshold: float) -> Column:
        """Return a sorted array of the base spans and the outermost candidates that score above ``threshold``."""
        weights = self.weights

        @arrow_udf("array<double>")
        def predict_scores(batch: pa.Array) -> pa.Array:
            span_features = batch.flatten()
            span_indices = np.repeat(
                np.arange(len(span_features)), span_features.value_lengths()
            )
            margins = np.bincount(
                span_indices,
                weights[span_features.flatten().to_numpy()],
                len(span_features),
            )
            offsets = np.append(0, np.cumsum(batch.value_lengths())).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, _sigmoid(margins))

        def with_score(span: Column, score: Column) -> Column:
            return span.dropFields("votes", "features").withField(
                "score", when(span.base, 1.0).otherwise(score)
            )

        scored_spans = zip_with(
            candidate_spans,
            predict_scores(candidate_spans.getField("features")),
            with_score,
        )
        accepted_spans = F.filter(
            scored_spans, lambda span: span.base | (span.score > threshold)
        )
        return spans.sort_spans(spans.drop_nested_spans(accepted_spans), KINDS)


def find_personal_data(
    docs_df: DataFrame, model: SpanClassifier | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (``kind``, ``start``, ``end``, ``base``, ``score``) of each ``text``.

    Base spans are always reported: email addresses, IPv4 addresses, card numbers that pass the Luhn check, and
    international phone numbers. The classifier adds other spans of ``KINDS``. If no ``model`` is given, one is
    trained on ``docs_df``. A null or empty text has no spans.
    """
    candidates_df = _extract_candidates(docs_df)
    if model is None:
        candidates_df = materialize(candidates_df)
        model = _train(candidates_df)
    return candidates_df.select(
        "doc_id", model.accepted(col("candidates"), threshold).alias("spans")
    )


def train_span_classifier(
    docs_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SpanClassifier:
    """Estimate reliabilities from all candidates in ``docs_df``, and fit the classifier on up to ``max_examples``."""
    return _train(materialize(_extract_candidates(docs_df)), max_examples)


def mask_personal_data(
    docs_df: DataFrame, model: SpanClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return ``docs_df`` with each PII span in ``text`` replaced by a placeholder for its kind, such as ``[EMAIL]``.

    ``n_chars``, if present, is updated when the text changes. Rows without a span are unchanged.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    temp_col = unique_column_name(docs_df, "candidates")
    pii_spans = model.accepted(col(temp_col), threshold)
    masked = spans.redact(
        col("text"),
        pii_spans,
        lambda span: concat(lit("["), upper(span.kind), lit("]")),
    )
    return with_updated_text(
        docs_df.withColumn(temp_col, _build_candidates_column(sanitize_text())), masked
    ).drop(temp_col)


def estimate_reliabilities(
    votes: np.ndarray,
    counts: np.ndarray,
    known_positive: np.ndarray,
    n_iterations: int = 200,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it does not abstain, and each vote pattern's probability of being PII.

    ``votes`` has one row per pattern, with its frequency in ``counts``. Labeler errors are assumed to be independent.
    Patterns flagged in ``known_positive`` are fixed at probability 1 to anchor the estimate.
    """
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    positive_rate = PRIOR_SHARE
    for _ in range(n_iterations):
        posteriors = np.where(
            known_positive,
            1.0,
            _sigmoid(_logit(positive_rate) + votes @ _logit(reliability)),
        )
        correct_votes = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        reliability = (correct_votes + PRIOR_WEIGHT * PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + PRIOR_WEIGHT
        )
        positive_rate = (counts @ posteriors + PRIOR_WEIGHT * PRIOR_SHARE) / (
            counts.sum() + PRIOR_WEIGHT
        )
        reliability = np.clip(reliability, *RELIABILITY_RANGE)
        positive_rate = np.clip(positive_rate, *SHARE_RANGE)
    return reliability, posteriors


def _extract_candidates(docs_df: DataFrame) -> DataFrame:
    limit_arrow_batch_size(docs_df.sparkSession)
    return repartition_if_small(docs_df.select("doc_id", "text")).select(
        "doc_id", _build_candidates_column(sanitize_text()).alias("candidates")
    )


def _build_candidates_column(text_col: Column) -> Column:
    result_type = to_arrow_type(DataType.fromDDL(CANDIDATES_SCHEMA))

    @arrow_udf(CANDIDATES_SCHEMA)
    def generate_candidates(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([list(_featurize_candidates(text.as_py()))], result_type)
                for text in texts
            ]
        )

    return generate_candidates(text_col)


def _featurize_candidates(text: str) -> Iterator[tuple]:
    for span in candidates(text):
        votes = [labeler(span) for labeler in LABELERS]
        yield span.kind, span.start, span.end, span.base, votes, _extract_features(
            span, votes
        )


def _extract_features(span: Candidate, votes: list[int]) -> list[int]:
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", span.value))
    feature_names = [
        "kind",
        *(
            f"vote {labeler_idx} {vote}"
            for labeler_idx, vote in enumerate(votes)
            if vote
        ),
        f"shape {shape}",
        f"first {span.words[:1]}",
        f"last {span.words[-1:]}",
        f"before {span.words_before[-1:]}",
        f"after {span.words_after[:1]}",
    ]
    return [_hash_feature(span.kind, name) for name in feature_names]


def _hash_feature(kind: str, feature: str) -> int:
    return zlib.crc32(f"{kind} {feature}".encode()) % FEATURE_SLOTS


def _train(
    candidates_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SpanClassifier:
    spans_df = candidates_df.select("doc_id", inline("candidates"))
    patterns = sorted(spans_df.groupBy(*VOTE_PATTERN_COLUMNS).count().collect())
    # Initialize the classifier to the labelers' weighted vote, so it falls back to that for cases not in the corpus.
    initial_weights, reliabilities, soft_labels = np.zeros(FEATURE_SLOTS), {}, {}
    for kind in KINDS:
        kind_rows = [row for row in patterns if row.kind == kind]
        votes = np.array([row.votes for row in kind_rows], float).reshape(
            -1, len(LABELERS)
        )
        counts = np.array([row["count"] for row in kind_rows], float)
        is_base = np.array([row.base for row in kind_rows], bool)
        reliability, posteriors = estimate_reliabilities(votes, counts, is_base)
        soft_labels |= {
            (kind, row.base, *row.votes): posterior
            for row, posterior in zip(kind_rows, posteriors)
        }
        reliabilities[kind] = {
            labeler.__name__: float(value)
            for labeler, value in zip(LABELERS, reliability)
        }
        initial_weights[_hash_feature(kind, "kind")] = _logit(PRIOR_SHARE)
        for labeler_idx, weight in enumerate(_logit(reliability)):
            initial_weights[
                [_hash_feature(kind, f"vote {labeler_idx} {vote}") for vote in (1, -1)]
            ] = (weight, -weight)

    sample = _stratified_sample(spans_df, patterns, max_examples) if patterns else []
    if not sample:
        return SpanClassifier(initial_weights, reliabilities)
    targets = np.array([soft_labels[row.kind, row.base, *row.votes] for row in sample])
    return SpanClassifier(
        _fit_logistic([row.features for row in sample], targets, initial_weights),
        reliabilities,
    )


def _stratified_sample(spans_df: DataFrame, patterns: list, size: int) -> list:
    """Sample up to ``size`` candidates, with the same quota per vote pattern so that rare patterns are included."""
    counts_df = spans_df.sparkSession.createDataFrame(
        pa.Table.from_pylist([row.asDict() for row in patterns]),
        "kind string, base boolean, votes array<tinyint>, count bigint",
    )
    # The scaled hash approximates a candidate's rank within its pattern, so the quota filters rows before the shuffle.
    approx_rank = F.abs(xxhash64("doc_id", "start", "features") / float(2**63)) * col(
        "count"
    )
    quota = bisect_right(
        range(1, size + 1),
        size,
        key=lambda cap: sum(min(row["count"], cap) for row in patterns),
    )
    ranked_df = spans_df.join(broadcast(counts_df), VOTE_PATTERN_COLUMNS).select(
        approx_rank.alias("draw"), *VOTE_PATTERN_COLUMNS, "features"
    )
    return (
        ranked_df.where(col("draw") <= quota + 1)
        .distinct()
        .orderBy("draw")
        .limit(size)
        .collect()
    )


def _fit_logistic(
    features: list[list[int]],
    targets: np.ndarray,
    initial_weights: np.ndarray,
    n_iterations: int = 150,
    l2_penalty: float = 0.3,
) -> np.ndarray:
    """Minimize soft-label cross-entropy with AdaGrad, using L2 regularization towards ``initial_weights``."""
    feature_indices = np.concatenate(features)
    span_indices = np.repeat(
        np.arange(len(features)), [len(span_features) for span_features in features]
    )
    weights = initial_weights.copy()
    squared_grad_sum = np.full(len(initial_weights), 1e-3)
    for _ in range(n_iterations):
        errors = _sigmoid(np.bincount(span_indices, weights[feature_indices])) - targets
        gradient = np.bincount(
            feature_indices, errors[span_indices], len(weights)
        ) + l2_penalty * (weights - initial_weights)
        squared_grad_sum += gradient**2
        weights -= 0.3 * gradient / np.sqrt(squared_grad_sum)
    return weights


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _logit(probability):
    return np.log(probability / (1 - probability))
