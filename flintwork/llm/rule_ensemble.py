"""Sparse rule ensembles (RuleFit; Friedman and Popescu, 2008): classifiers made of a few interpretable rules.

Shallow gradient-boosted trees generate one candidate rule per root-to-node path. Lasso logistic regression then
selects a sparse subset. Fitting runs in memory on a bounded sample; the fitted model is a native Spark expression.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from flintwork.llm.columns import sigmoid

BINS = 128
LEARNING_RATE = 0.2
# Fraction of rows and features sampled per tree, so that the trees generate different rules.
SUBSAMPLE = 0.6
MIN_LEAF_ROWS = 2
MIN_GAIN = 0.5
MAX_SWEEPS = 200


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, np.ndarray] | Column) -> np.ndarray | Column:
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(
    rule: Rule, features: Mapping[str, np.ndarray] | Column
) -> np.ndarray | Column:
    """Return whether all of a rule's conditions hold, given named feature arrays or a struct column."""
    return reduce(and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds for label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    @classmethod
    def fit(
        cls,
        features: Mapping[str, np.ndarray],
        labels: np.ndarray,
        n_trees: int = 40,
        max_depth: int = 3,
        penalty: float = 1e-3,
        seed: int = 1,
    ) -> "RuleEnsemble":
        """Fit the ensemble to 0/1 labels. A higher L1 ``penalty`` selects fewer rules.

        Unless both classes are present, returns an intercept-only model that predicts the smoothed positive rate.
        """
        n_positives = int(labels.sum())
        prior_log_odds = float(
            np.log((n_positives + 1) / (len(labels) - n_positives + 1))
        )
        if n_positives in (0, len(labels)):
            return cls(prior_log_odds, {})
        candidates = _generate_boosted_rules(
            features,
            labels,
            prior_log_odds,
            n_trees,
            max_depth,
            np.random.default_rng(seed),
        )
        rules_by_coverage: dict[bytes, Rule] = {}
        for rule in sorted(candidates, key=len):
            rules_by_coverage.setdefault(
                np.packbits(evaluate_rule(rule, features)).tobytes(), rule
            )
        rules = list(rules_by_coverage.values())
        intercept, weights = fit_lasso_logistic(
            [evaluate_rule(rule, features) for rule in rules], labels, penalty
        )
        return cls(
            intercept,
            {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a Spark expression over a struct of features."""
        terms = [
            when(evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return sigmoid(_balanced_sum([lit(self.intercept), *terms]))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_lasso_logistic(
    columns: Sequence[np.ndarray], labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit L1-regularized logistic regression on boolean columns and return the intercept and weights.

    Minimizes mean log loss + penalty * sum(|weights|) by cyclic coordinate descent with damped Newton steps. Most
    sweeps update only the active set of non-zero weights.
    """
    columns = [np.ones(len(labels), bool), *columns]
    weights = np.zeros(len(columns))
    margin = np.zeros(len(labels))
    residual = 0.5 - labels
    for sweep in range(MAX_SWEEPS):
        is_full_sweep, max_step = sweep % 10 == 0, 0.0
        for j in range(len(columns)) if is_full_sweep else np.flatnonzero(weights):
            covered_residual = residual[columns[j]]
            hessian = (
                np.abs(covered_residual).sum()
                - covered_residual @ covered_residual
                + 1e-9
            )
            newton_weight = weights[j] - covered_residual.sum() / hessian
            shrinkage = penalty * len(labels) / hessian if j else 0.0
            step = np.clip(
                np.sign(newton_weight) * max(abs(newton_weight) - shrinkage, 0.0)
                - weights[j],
                -1,
                1,
            )
            if step:
                weights[j] += step
                margin += step * columns[j]
                residual = _sigmoid(margin) - labels
                max_step = max(max_step, abs(step))
        if is_full_sweep and max_step < 1e-3:
            break
    return float(weights[0]), weights[1:]


def _generate_boosted_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prior_log_odds: float,
    n_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees on log loss and yield the path to each non-root node as a candidate rule."""
    quantiles = np.linspace(0, 1, BINS, endpoint=False)[1:]
    bins = {
        name: np.searchsorted(np.quantile(values, quantiles), values)
        for name, values in features.items()
    }
    margin = np.full(len(labels), prior_log_odds)
    for _ in range(n_trees):
        probabilities = _sigmoid(margin)
        gradient, hessian = probabilities - labels, probabilities * (1 - probabilities)
        sampled_features = rng.permutation(list(features))[
            : int(np.ceil(SUBSAMPLE * len(features)))
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [
            ((), np.flatnonzero(rng.random(len(labels)) < SUBSAMPLE))
        ]
        while nodes:
            path, rows = nodes.pop()
            splits = [
                (
                    *_find_best_split(bins[name][rows], gradient[rows], hessian[rows]),
                    name,
                )
                for name in sampled_features
            ]
            gain, split_bin, name = max(splits)
            if len(path) < max_depth and gain > MIN_GAIN:
                is_above, values = bins[name][rows] > split_bin, features[name][rows]
                threshold = float(values[~is_above].max() + values[is_above].min()) / 2
                for side in (False, True):
                    nodes.append(
                        (
                            (*path, Condition(name, side, threshold)),
                            rows[is_above == side],
                        )
                    )
                    yield nodes[-1][0]
            elif path:
                margin[evaluate_rule(path, features)] -= (
                    LEARNING_RATE * gradient[rows].sum() / (hessian[rows].sum() + 1)
                )


def _find_best_split(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> tuple[float, int]:
    """Return the best second-order split gain for one feature, and the last bin on the left side of that split."""
    count, g, h = (
        np.bincount(bins, weights, BINS).cumsum()
        for weights in (None, gradient, hessian)
    )
    gain = (
        g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
    )
    gain[np.minimum(count, count[-1] - count) < MIN_LEAF_ROWS] = 0
    return float(gain.max()), int(gain.argmax())


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum terms as a balanced tree, since a chain of hundreds of additions is too deep for the Spark analyzer."""
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )
