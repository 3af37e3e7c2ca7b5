"""L2-regularised logistic regression on a vector column ``features``, using Spark ML.

The penalty applies to the weights of standardised features, and not to the intercept.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    col,
    collect_set,
    count_if,
    element_at,
    inline,
    lit,
    struct,
)

from flintwork.operators.ml.feature_index import FeatureIndex

BINARY_CLASSES = (0, 1)
INTERCEPT_POSITION = -1


@dataclass(frozen=True)
class Training:
    """Hyperparameters for logistic regression."""

    iterations: int = 10
    penalty: float = 0.01

    def estimator(self, family: str) -> LogisticRegression:
        return LogisticRegression(
            family=family, maxIter=self.iterations, regParam=self.penalty
        )


def filter_binary_labels(df: DataFrame) -> DataFrame:
    """Return the rows whose ``label`` is 0 or 1."""
    return df.filter(col("label").isin(*BINARY_CLASSES))


def fit_binary(df: DataFrame, config: Training = Training()) -> LogisticRegressionModel:
    """Train on the rows labelled 0 or 1. If only one class occurs, it is always predicted."""
    return config.estimator("binomial").fit(filter_binary_labels(df))


def score_binary(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Add the ``margin`` (log odds) and ``probability`` of class 1, and a ``prediction``. Supports streaming."""
    return model.transform(df).select(
        *df.columns,
        vector_to_array("rawPrediction")[1].alias("margin"),
        vector_to_array("probability")[1].alias("probability"),
        col("prediction").cast("int"),
    )


def build_coefficient_table(
    spark: SparkSession, index: FeatureIndex, weights: np.ndarray, intercept: float
) -> DataFrame:
    """Return a linear model's coefficients as ``position`` and ``weight`` rows, with the intercept at position -1."""
    coefficients = index.all_positions(spark, weights[None]).select(
        "position", col("values")[0].alias("weight")
    )
    return coefficients.union(
        spark.range(1).select(lit(INTERCEPT_POSITION), lit(intercept))
    )


def confusion_matrix(
    predictions: DataFrame, classes: Sequence[int] = BINARY_CLASSES
) -> DataFrame:
    """Return the row count ``n`` for every (``label``, ``prediction``) pair of ``classes``, including zero counts."""
    cells = [
        struct(
            lit(label).alias("label"),
            lit(predicted).alias("prediction"),
            count_if((col("label") == label) & (col("prediction") == predicted)).alias(
                "n"
            ),
        )
        for label, predicted in product(classes, repeat=2)
    ]
    return predictions.agg(array(*cells).alias("cells")).select(inline("cells"))


@dataclass(frozen=True)
class MultinomialClassifier:
    """A classifier over a fixed set of ``classes``, fitted only on those ``seen`` in the training data.

    Unseen classes get probability 0. Including them in training would make their intercepts diverge.
    """

    classes: Sequence[int]
    seen: Sequence[int]
    model: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls, df: DataFrame, classes: Sequence[int], config: Training = Training()
    ) -> "MultinomialClassifier":
        """Train on the rows whose ``label`` is in ``classes``. If there are none, all classes are equally likely."""
        examples = df.filter(col("label").isin(*classes))
        seen_classes = sorted(examples.agg(collect_set("label")).first()[0])
        if len(seen_classes) < 2:
            return cls(classes, seen_classes or classes, None)
        encoded = examples.withColumn(
            "label", array_position(lit(seen_classes), col("label")) - 1
        )
        return cls(classes, seen_classes, config.estimator("multinomial").fit(encoded))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a probability ``pC`` for each class C, and the most likely class as ``prediction`` (first on ties)."""
        if self.model is None:
            scored, probabilities = df, array_repeat(
                lit(1 / len(self.seen)), len(self.seen)
            )
        else:
            scored, probabilities = self.model.transform(df), vector_to_array(
                "probability"
            )
        probability_cols = {
            f"p{c}": probabilities[self.seen.index(c)] if c in self.seen else lit(0.0)
            for c in self.classes
        }
        best_position = array_position(
            array(*probability_cols), array_max(array(*probability_cols))
        ).cast("int")
        prediction = element_at(lit(list(self.classes)), best_position).alias(
            "prediction"
        )
        return scored.withColumns(probability_cols).select(
            *df.columns, *probability_cols, prediction
        )
