"""Rule-based quality filtering: fixed thresholds, then robust outlier detection per language and source.

Typical text statistics vary by language and source, and low-quality text often stands out only in a combination of
features. Each document is therefore mapped to a feature vector and rejected if its Mahalanobis distance from its
peer group's minimum covariance determinant (MCD) estimate is too large. No Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log1p,
    min_by,
    posexplode,
    sqrt,
    to_json,
)

from flintwork.functions.evaluation import with_pushdown_barrier
from flintwork.llm.columns import sanitize_text
from flintwork.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from flintwork.llm.text_statistics import safe_ratio, text_counts
from flintwork.operators.skew import lookup_join
from flintwork.sizing import repartition_if_small
from flintwork.storage import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Minimum standard deviation per feature of ``build_feature_vector``. Its square is added to the estimated variance.
MIN_STDDEVS = (0.25, 0.1, 0.05, 0.05, 0.05, 0.08, 0.15)


def evaluate_quality(
    docs: DataFrame,
    false_positive_rate: float = 1e-5,
    min_peers: int = 50,
    support_fraction: float = 0.75,
) -> DataFrame:
    """Evaluate the quality of each row of ``docs`` (``doc_id``, ``text``, ``lang`` and ``source``).

    Returns ``doc_id``, the ``REPORTED_COUNTS`` from ``text_counts``, and:

    - ``base_failed``: the text has under 20 words (including null or empty text), or over 30% of its words are in
      repeated runs.
    - ``kept``: the row passes those checks and is not an outlier at ``false_positive_rate``, assuming normality.
    - ``distance``: the Mahalanobis distance from the peer group.
    - ``scope``: that peer group, as JSON.

    Peers are all rows with the same language and source that pass the fixed thresholds, including duplicates; a null
    language or source is treated as a regular value. Groups with fewer than ``min_peers`` rows fall back to the whole
    language, then to the whole corpus. If that is also too small, distance and scope are null and only the fixed
    thresholds apply.
    """
    with_counts = repartition_if_small(
        docs.select("doc_id", "text", "lang", "source")
    ).select(
        "doc_id",
        _peer_scopes().alias("scopes"),
        with_pushdown_barrier(counts=text_counts(sanitize_text())),
    )
    counts = col("counts")
    base_failed = (counts.n_words < MIN_WORDS) | (
        100 * counts.n_repeat_words > MAX_REPEATED_PERCENT * counts.n_words
    )
    with_features = materialize(with_counts).withColumns(
        {
            "group": col("scopes")[0],
            "base_failed": base_failed,
            "x": build_feature_vector(counts),
        }
    )

    group_scopes = materialize(_select_narrowest_scopes(with_features, min_peers))
    peers = with_features.filter(~col("base_failed")).select(
        explode("scopes").alias("scope"), "x"
    )
    points = materialize(
        lookup_join(
            peers, group_scopes.select("scope").distinct(), ["scope"], "left_semi"
        )
    )
    estimates = materialize(
        lookup_join(
            group_scopes, fit_mcd(points, MIN_STDDEVS, support_fraction), ["scope"]
        )
    )

    max_distance = chi_square_quantile(1 - false_positive_rate, len(MIN_STDDEVS)) ** 0.5
    scored = lookup_join(with_features, estimates, ["group"], "left")
    scored = scored.withColumn(
        "distance", sqrt(squared_mahalanobis_distance(len(MIN_STDDEVS)))
    )
    passes_checks = ~col("base_failed") & coalesce(
        col("distance") <= max_distance, lit(True)
    )
    count_cols = [counts[name].alias(name) for name in REPORTED_COUNTS]
    return scored.select(
        "doc_id",
        *count_cols,
        "base_failed",
        passes_checks.alias("kept"),
        "distance",
        "scope"
    )


def build_feature_vector(counts: Column) -> Column:
    """Build approximately normal features, using log transforms for sizes and arcsine square roots for proportions."""

    def arcsine_sqrt(numerator: Column, denominator: Column) -> Column:
        return asin(sqrt(safe_ratio(numerator, denominator)))

    return array(
        log1p(counts.n_words),
        log1p(safe_ratio(counts.word_chars, counts.n_words)),
        arcsine_sqrt(counts.n_distinct_words, counts.n_words),
        arcsine_sqrt(counts.n_symbols, counts.word_chars),
        arcsine_sqrt(counts.n_capitals, counts.word_chars),
        arcsine_sqrt(counts.n_punctuation + counts.n_digits, counts.word_chars),
        arcsine_sqrt(counts.n_dup_lines, counts.n_lines),
    )


def _peer_scopes() -> Column:
    """Return a row's peer group keys, narrowest first: language and source, language, whole corpus."""
    lang = col("lang").cast("string")
    source = col("source").cast("string")
    return array(to_json(array(lang, source)), to_json(array(lang)), lit("[]"))


def _select_narrowest_scopes(df: DataFrame, min_peers: int) -> DataFrame:
    """Select the narrowest ``scope`` with at least ``min_peers`` peers per ``group``, omitting groups with none."""
    group_counts = df.groupBy("group", "scopes").agg(
        count_if(~col("base_failed")).alias("n")
    )
    candidates = group_counts.select(
        "group", "n", posexplode("scopes").alias("width", "scope")
    )
    eligible_scopes = (
        candidates.groupBy("scope")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= min_peers)
        .select("scope")
    )
    eligible_candidates = lookup_join(
        candidates, eligible_scopes, ["scope"], "left_semi"
    )
    return eligible_candidates.groupBy("group").agg(
        min_by("scope", "width").alias("scope")
    )
