"""Cross-validation for selecting the penalty of a binary logistic regression.

Spark ML's CrossValidator averages per-fold means, which overweights rows in small folds, and clips probabilities
before taking their logarithm. This module weights every row equally and computes its loss from the margin.
"""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, product

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p, zeroifnull

from flintwork.operators.ml.logistic import (
    BINARY_CLASSES,
    Training,
    fit_binary,
    score_binary,
)


def compute_validation_losses(
    df: DataFrame,
    n_folds: int,
    penalties: Sequence[float],
    iterations: int,
    parallelism: int = 3,
) -> dict[float, float | None]:
    """Return the mean out-of-fold log loss for each penalty.

    ``df`` has ``features``, a ``label`` of 0 or 1 and a zero-based ``fold``, and is read many times. All losses
    are None if any training set lacks a class. Up to ``parallelism`` fits run at once, each caching its training set.
    """
    counts = df.groupBy("fold", "label").count().collect()
    if any(
        {row.label for row in counts if row.fold != fold} != set(BINARY_CLASSES)
        for fold in range(n_folds)
    ):
        return dict.fromkeys(penalties)

    @inheritable_thread_target(df.sparkSession)
    def compute_fold_loss(trial: tuple[float, int]) -> float:
        penalty, fold = trial
        is_held_out = col("fold") == fold
        model = fit_binary(df.filter(~is_held_out), Training(iterations, penalty))
        return (
            score_binary(model, df.filter(is_held_out))
            .agg(zeroifnull(F.sum(log_loss())))
            .first()[0]
        )

    with ThreadPoolExecutor(parallelism) as pool:
        trial_losses = list(
            pool.map(compute_fold_loss, product(penalties, range(n_folds)))
        )
    n_rows = sum(row["count"] for row in counts)
    return {
        penalty: sum(fold_losses) / n_rows
        for penalty, fold_losses in zip(penalties, batched(trial_losses, n_folds))
    }


def select_best_penalty(losses: Mapping[float, float | None]) -> float:
    """Return the penalty with the lowest loss (largest on ties), or the closest to the default if any loss is None."""
    if None in losses.values():
        return min(
            losses, key=lambda penalty: (abs(penalty - Training.penalty), -penalty)
        )
    return min(losses, key=lambda penalty: (losses[penalty], -penalty))


def log_loss() -> Column:
    """Compute a row's natural log loss from ``label`` and ``margin``, in a stable form that cannot overflow."""
    neg_signed_margin = (1 - 2 * col("label")) * col("margin")
    return greatest(neg_signed_margin, lit(0.0)) + log1p(exp(-F.abs(neg_signed_margin)))
