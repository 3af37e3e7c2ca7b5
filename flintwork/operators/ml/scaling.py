"""Scale features to unit sample standard deviation.

Features are not mean-centred, which preserves signs, zeros and sparsity. A constant feature scales to 0.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    nullif,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from flintwork.functions.numbers import is_finite
from flintwork.operators.skew import lookup_join
from flintwork.storage import materialize


def filter_finite_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the rows whose ``features`` are all non-null and finite."""
    return df.filter(reduce(and_, map(is_finite, features)))


def assemble_and_scale(features: Sequence[str]) -> Pipeline:
    """Build a pipeline that assembles columns, in order, into a ``features`` vector and scales it into ``scaled``."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(
        stages=[assembler, StandardScaler(inputCol="features", outputCol="scaled")]
    )


@dataclass(frozen=True)
class ColumnScaling:
    """A fitted scaler for scalar numeric columns. A constant column's standard deviation is stored as ``None``."""

    deviations: Mapping[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "ColumnScaling":
        # Detect constant columns by min and max, since merging partial variances can leave a tiny non-zero result.
        stddevs = [
            when(F.min(name) < F.max(name), stddev_samp(name)).alias(name)
            for name in features
        ]
        return cls(df.agg(*stddevs).first().asDict())

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns of a batch or streaming DataFrame with their scaled values."""
        return df.withColumns(
            {
                name: col(name) / stddev if stddev else lit(0.0)
                for name, stddev in self.deviations.items()
            }
        )


def scale_sparse(entries: DataFrame) -> DataFrame:
    """Add a ``scaled`` column to the non-zero sparse vector entries from ``sources.libsvm.entries``.

    Each position's variance accounts for implicit zeros analytically. Vectors are never densified,
    so this also supports hashed features with billions of dimensions.
    """
    value = nullif("value", lit(0.0))
    moments = materialize(
        entries.groupBy("position").agg(
            count_if(zeroifnull("place") == 0).alias("n_vectors_begun"),
            count(value).alias("n"),
            avg(value).alias("mean"),
            when(F.min(value) < F.max(value), var_pop(value))
            .otherwise(0.0)
            .alias("variance"),
        )
    )
    n = col("n")
    n_vectors = moments.agg(F.sum("n_vectors_begun")).scalar()
    sum_squares = n * (col("variance") + F.pow("mean", 2) * (n_vectors - n) / n_vectors)
    stddevs = moments.select(
        "position", sqrt(try_divide(sum_squares, n_vectors - 1)).alias("_deviation")
    )
    joined = lookup_join(entries.filter(value.isNotNull()), stddevs, ["position"])
    return joined.withColumn(
        "scaled", zeroifnull(try_divide("value", "_deviation"))
    ).drop("_deviation")
