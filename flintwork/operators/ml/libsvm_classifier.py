"""End-to-end classification of LIBSVM files: penalty selection, training, model persistence and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from flintwork.operators.ml.cross_validation import (
    select_best_penalty,
    compute_validation_losses,
)
from flintwork.operators.ml.feature_index import FeatureIndex
from flintwork.operators.ml.logistic import (
    Training,
    filter_binary_labels,
    fit_binary,
    score_binary,
)
from flintwork.sizing import repartition_if_small
from flintwork.sources import libsvm
from flintwork.sources.literals import from_tuples
from flintwork.storage import Folder, persisted, scratch_scope


@dataclass(frozen=True)
class LibsvmClassifier:
    """A logistic regression model and the feature ``index`` it was trained with.

    Each save writes a new numbered version, so retraining never affects a job that is loading the
    model. Incomplete saves are ignored on load.
    """

    regression: LogisticRegressionModel
    index: FeatureIndex

    @classmethod
    def is_saved(cls, folder: Folder) -> bool:
        return bool(_list_completed_versions(folder))

    @classmethod
    def load(cls, folder: Folder) -> "LibsvmClassifier":
        """Load the latest completed version."""
        if not (completed_versions := _list_completed_versions(folder)):
            raise FileNotFoundError(f"no model has been saved under {folder.path}")
        latest = completed_versions[-1]
        return cls(
            LogisticRegressionModel.load((latest / "regression").path),
            FeatureIndex.load(latest / "index"),
        )

    def save(self, folder: Folder) -> None:
        version = folder / f"version-{len(_list_versions(folder))}"
        self.regression.save((version / "regression").path)
        self.index.save(version / "index")

    def score(self, lines: DataFrame) -> DataFrame:
        """Replace each valid ``line`` with its ``label`` and the ``score_binary`` columns. Supports streaming.

        Features not seen during training are ignored.
        """
        vectors = libsvm.with_features(
            self.index.renumber(libsvm.parse_valid_lines(lines)), len(self.index)
        )
        return score_binary(self.regression, vectors).drop("features")


def train_from_files(
    spark: SparkSession,
    path: str,
    model_path: str,
    penalties: Sequence[float] = (Training.penalty,),
    iterations: int = Training.iterations,
    n_folds: int = 3,
) -> DataFrame:
    """Cross-validate ``penalties`` on a LIBSVM file or folder, train with the best, and save to ``model_path``.

    Uses all valid lines labelled 0 or 1. Folds are assigned by the CRC-32 of each line, so they are independent of
    file layout and duplicates never leak across a split. Returns one row per ``penalty`` with the ``n_lines`` used,
    the held-out ``log_loss``, and a ``chosen`` flag marking the result of ``select_best_penalty``. The loss is null if
    any training set lacks a class. No model is saved if there are no usable lines.
    """
    penalties = sorted(set(map(float, penalties)))
    if not penalties or penalties[0] < 0 or n_folds < 2:
        raise ValueError(
            "expected at least one penalty, none of them negative, and at least two folds"
        )
    lines = repartition_if_small(spark.read.text(path).toDF("line")).withColumn(
        "fold", crc32("line") % n_folds
    )
    with scratch_scope():
        with persisted(
            filter_binary_labels(libsvm.parse_valid_lines(lines))
        ) as examples:
            max_index, n_lines = examples.agg(
                libsvm.max_feature_index(), F.count("*")
            ).first()
            index = FeatureIndex.of(examples, max_index)
            training_df = libsvm.materialize_features(
                index.renumber(examples), len(index)
            )
        losses = compute_validation_losses(training_df, n_folds, penalties, iterations)
        best_penalty = select_best_penalty(losses)
        if n_lines:
            LibsvmClassifier(
                fit_binary(training_df, Training(iterations, best_penalty)), index
            ).save(Folder(spark, model_path))
    report_rows = [
        (penalty, n_lines, loss, penalty == best_penalty)
        for penalty, loss in losses.items()
    ]
    report_df = from_tuples(
        spark, report_rows, ["penalty", "n_lines", "log_loss", "chosen"]
    )
    return report_df.withColumn("log_loss", col("log_loss").cast("double"))


def score_files(spark: SparkSession, path: str, model_path: str) -> DataFrame:
    """Score each valid line of a LIBSVM file or folder with the model at ``model_path``, keeping it as ``text``."""
    lines = spark.read.text(path).select(
        col("value").alias("text"), col("value").alias("line")
    )
    return LibsvmClassifier.load(Folder(spark, model_path)).score(lines)


def _list_versions(folder: Folder) -> list[Folder]:
    return list(
        takewhile(Folder.exists, (folder / f"version-{number}" for number in count()))
    )


def _list_completed_versions(folder: Folder) -> list[Folder]:
    """List the fully saved versions. The index is written last, so it marks a version as complete."""
    return [
        version
        for version in _list_versions(folder)
        if (version / "index").is_written()
    ]
