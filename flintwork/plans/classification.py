"""Jobs that train and apply logistic regression models on ``libsvm_lines`` and ``feature_rows``.

If ``path`` is given, the LIBSVM jobs read text files from that path instead of the table.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from flintwork.operators.ml import logistic
from flintwork.operators.ml.logistic import Training
from flintwork.plans.inputs import POINT_FEATURES, LibsvmVectors, read_valid_points
from flintwork.sources.literals import empty_table


def libsvm_logistic(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    iterations: int = Training.iterations,
    penalty: float = Training.penalty,
) -> DataFrame:
    """Train a binary logistic regression on the LIBSVM lines labelled 0 or 1, and score those lines."""
    vectors = LibsvmVectors.load(spark, data_dir, path)
    if not vectors.n_binary:
        return empty_table(
            spark,
            "line_id bigint, label double, margin double, probability double, prediction int",
        )
    training_df = logistic.filter_binary_labels(vectors.rows)
    model = logistic.fit_binary(training_df, Training(iterations, penalty))
    return logistic.score_binary(model, training_df).drop("features")


def libsvm_logistic_coefficients(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    iterations: int = Training.iterations,
    penalty: float = Training.penalty,
) -> DataFrame:
    """Return the fitted coefficients on the original feature scale, with the intercept at position -1."""
    vectors = LibsvmVectors.load(spark, data_dir, path)
    if not vectors.n_binary:
        return logistic.build_coefficient_table(
            spark, vectors.index, np.zeros(len(vectors.index)), 0.0
        )
    model = logistic.fit_binary(vectors.rows, Training(iterations, penalty))
    return logistic.build_coefficient_table(
        spark, vectors.index, model.coefficients.toArray(), model.intercept
    )


def libsvm_logistic_confusion(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    iterations: int = Training.iterations,
    penalty: float = Training.penalty,
) -> DataFrame:
    """Compute the confusion matrix on the training data."""
    scored = libsvm_logistic(spark, data_dir, path, iterations, penalty)
    return logistic.confusion_matrix(scored).withColumnRenamed("n", "n_lines")


def multinomial_logistic(
    spark: SparkSession,
    data_dir: str,
    classes: Sequence[int] = (0, 1, 2),
    iterations: int = Training.iterations,
    penalty: float = Training.penalty,
) -> DataFrame:
    """Train a multinomial logistic regression on the labelled points, and classify all points."""
    assembler = VectorAssembler(inputCols=list(POINT_FEATURES), outputCol="features")
    points = assembler.transform(read_valid_points(spark, data_dir)).select(
        "row_id", "label", "features"
    )
    classifier = logistic.MultinomialClassifier.fit(
        points, classes, Training(iterations, penalty)
    )
    return classifier.score(points).drop("features")
