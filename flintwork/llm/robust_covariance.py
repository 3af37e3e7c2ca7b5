"""Minimum covariance determinant (MCD) estimation for many groups at once, using only built-in Spark functions.

A group's MCD estimate is the mean and covariance of the fixed-size subset of rows whose covariance has the smallest
determinant, which makes it robust to arbitrarily extreme outliers in the remaining rows. It is computed with
concentration steps, or C-steps (Rousseeuw and Van Driessen, 1999): select the rows nearest to the current estimate,
refit on them, and repeat until the determinant stops decreasing. Two deterministic initializations are run and the
better result is kept.

Each step is one pass over the data. Tasks pre-aggregate moments into narrow distance bins, and only a few hundred
bins per group are shuffled to a single partition, so groups can be of any size. Estimates stay in a DataFrame and
are never collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    log1p,
    min_by,
    struct,
)

from flintwork.functions.evaluation import with_pushdown_barrier
from flintwork.operators.skew import lookup_join
from flintwork.storage import materialize

# Bins have equal width in log(1 + squared distance). The last bin also holds all larger distances.
DISTANCE_BINS_PER_UNIT = 32
MAX_DISTANCE_BIN = 511


def fit_mcd(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float = 0.75,
    tolerance: float = 0.02,
    max_steps: int = 20,
) -> DataFrame:
    """Estimate the ``centre`` and flat, row-major ``precision`` matrix of the finite vectors ``x`` per ``scope``.

    ``min_stddevs`` holds a positive standard deviation floor per dimension, whose square is added to the variance.
    This keeps the covariance invertible when a dimension is nearly constant, and sets the scale below which
    differences are negligible. ``support_fraction`` is the fraction of rows used for each estimate. Iteration stops
    when no log-determinant decreases by more than ``tolerance``. The covariance is scaled to be consistent for
    normally distributed data.
    """
    if not 0.5 <= support_fraction < 1 or min(min_stddevs) <= 0 or max_steps < 1:
        raise ValueError(
            "support must be from 0.5 to below 1, and the floors and max_steps positive"
        )
    estimates = materialize(_compute_initial_estimates(points, min_stddevs))
    for _ in range(max_steps):
        estimates = materialize(
            _run_concentration_step(
                lookup_join(points, estimates, ["scope"]), min_stddevs, support_fraction
            )
        )
        if estimates.filter(
            col("previous_log_det") - col("log_det") > tolerance
        ).isEmpty():
            break
    best_estimate = min_by(
        struct("centre", "precision", "log_det"), struct("log_det", "start")
    )
    return materialize(
        estimates.groupBy("scope")
        .agg(best_estimate.alias("best"))
        .select("scope", "best.*")
    )


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Compute the squared Mahalanobis distance of each row's ``x``, given its ``centre`` and ``precision``."""
    deviations = [f"(x[{i}] - centre[{i}])" for i in range(n_dims)]
    row_terms = []
    for i in range(n_dims):
        terms = [
            f"{1 if i == j else 2} * precision[{i * n_dims + j}] * {deviations[j]}"
            for j in range(i + 1)
        ]
        row_terms.append(f"{deviations[i]} * ({' + '.join(terms)})")
    return F.abs(F.expr(" + ".join(row_terms)))


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the lower incomplete gamma function."""
    shape, x = dof / 2, value / 2
    term_indices = range(int(2 * x) + 60)
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in term_indices
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _compute_initial_estimates(
    points: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Compute two initial estimates per scope: medians with interquartile ranges, and sample mean and covariance."""
    n_dims = len(min_stddevs)
    # Round to multiples of min_stddev so the exact percentile's state is bounded by the value range, not the row count.
    quartiles = [
        F.expr(
            f"percentile(rint(x[{i}] / {min_stddev}D) * {min_stddev}D, array(0.25, 0.5, 0.75)) AS q{i}"
        )
        for i, min_stddev in enumerate(min_stddevs)
    ]
    averages = [
        F.expr(f"avg({expr}) AS {name}")
        for name, expr in _moment_expressions(n_dims).items()
    ]
    iqr_covariance = [
        f"pow((q{i}[2] - q{i}[0]) / 1.349, 2)" if i == j else "0D"
        for i in range(n_dims)
        for j in range(n_dims)
    ]
    robust_estimate = _sql_array([f"q{i}[1]" for i in range(n_dims)]), _sql_array(
        iqr_covariance
    )
    initial_estimates = [
        struct(
            lit(init_id).alias("start"),
            centre.alias("centre"),
            covariance.alias("covariance"),
        )
        for init_id, (centre, covariance) in enumerate(
            [robust_estimate, _mean_and_covariance(n_dims, 1.0)]
        )
    ]
    summary = points.groupBy("scope").agg(*quartiles, *averages)
    return _invert_covariance(
        summary.select("scope", inline(array(*initial_estimates))), min_stddevs
    ).withColumn("log_det", lit(math.inf))


def _run_concentration_step(
    points: DataFrame, min_stddevs: Sequence[float], support_fraction: float
) -> DataFrame:
    """Run one C-step on points joined to their estimates. The cutoff bin gets a fractional weight to handle ties."""
    n_dims = len(min_stddevs)
    group_cols = ["scope", "start", "previous_log_det"]
    moments = _moment_expressions(n_dims)
    distance_bin = least(
        floor(log1p(squared_mahalanobis_distance(n_dims)) * DISTANCE_BINS_PER_UNIT),
        lit(MAX_DISTANCE_BIN),
    )
    bin_moments = (
        points.select(
            "scope",
            "start",
            col("log_det").alias("previous_log_det"),
            "x",
            distance_bin.alias("shell"),
        )
        .groupBy(*group_cols, "shell")
        .agg(
            count("*").alias("n"),
            *[F.expr(f"sum({expr}) AS {name}") for name, expr in moments.items()],
        )
    )
    window = Window.partitionBy(*group_cols)
    remaining_support = support_fraction * F.sum("n").over(window) - (
        F.sum("n").over(window.orderBy("shell")) - col("n")
    )
    support_bins = bin_moments.withColumn(
        "weight", least(remaining_support / col("n"), lit(1.0))
    ).filter(col("weight") > 0)
    weighted_averages = [
        F.expr(f"sum(weight * {name}) / sum(weight * n) AS {name}") for name in moments
    ]
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, n_dims), n_dims + 2
    )
    centre, covariance = _mean_and_covariance(n_dims, consistency_factor)
    estimates = support_bins.groupBy(*group_cols).agg(*weighted_averages)
    return _invert_covariance(
        estimates.select(
            *group_cols, with_pushdown_barrier(centre=centre, covariance=covariance)
        ),
        min_stddevs,
    )


def _invert_covariance(estimates: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Regularize ``covariance`` and replace it with its inverse and log-determinant, using in-place Gauss-Jordan."""
    n_dims = len(min_stddevs)
    ridge = ", ".join(
        f"{min_stddev**2 if i == j else 0}D"
        for i, min_stddev in enumerate(min_stddevs)
        for j in range(n_dims)
    )
    row = f"int(at div {n_dims})"
    column = f"at % {n_dims}"
    pivot = f"s.precision[k * {n_dims + 1}]"
    elimination_sql = f"""
        CASE WHEN {row} = k AND {column} = k THEN 1 / {pivot}
             WHEN {row} = k THEN cell / {pivot}
             WHEN {column} = k THEN -cell / {pivot}
             ELSE cell - s.precision[{row} * {n_dims} + k] * s.precision[k * {n_dims} + {column}] / {pivot} END"""
    inverse_sql = f"""
        aggregate(
            sequence(0, {n_dims - 1}),
            named_struct('precision', zip_with(covariance, array({ridge}), (c, r) -> c + r), 'log_det', 0D),
            (s, k) -> named_struct(
                'precision', transform(s.precision, (cell, at) -> {elimination_sql}),
                'log_det', s.log_det + ln({pivot})))"""
    return estimates.select("*", inline(array(F.expr(inverse_sql)))).drop("covariance")


def _moment_expressions(n_dims: int) -> dict[str, str]:
    """Map the column name of each first and second moment to the SQL expression it averages."""
    first_moments = {f"m{i}": f"x[{i}]" for i in range(n_dims)}
    return first_moments | {
        f"m{i}_{j}": f"x[{i}] * x[{j}]" for i in range(n_dims) for j in range(i + 1)
    }


def _mean_and_covariance(n_dims: int, scale: float) -> tuple[Column, Column]:
    entries = [
        f"{scale}D * (m{max(i, j)}_{min(i, j)} - m{i} * m{j})"
        for i in range(n_dims)
        for j in range(n_dims)
    ]
    return _sql_array([f"m{i}" for i in range(n_dims)]), _sql_array(entries)


def _sql_array(elements: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(elements)})")
