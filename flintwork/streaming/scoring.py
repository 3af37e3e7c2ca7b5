"""Streaming inference with fitted models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flintwork.operators.ml.centres import Centres, assign
from flintwork.operators.ml.libsvm_classifier import LibsvmClassifier
from flintwork.operators.ml.scaling import ColumnScaling, filter_finite_rows
from flintwork.storage import Folder
from flintwork.streaming.job import FileSinkJob, TableJob


@dataclass
class LogisticScoring(FileSinkJob):
    """Scores valid LIBSVM lines with the latest classifier at ``model_path``, loaded when the job starts."""

    model_path: str

    schema = "line_id bigint, probability double, prediction int"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        classifier = LibsvmClassifier.load(Folder(self.spark, self.model_path))
        return classifier.score(stream_df).select(
            "line_id", "probability", "prediction"
        )


@dataclass
class ClusterSizes(TableJob):
    """Assigns finite points to fixed centroids and tracks each cluster's size and mean squared distance.

    The output table is the only state: each batch merges its points into the previous totals.
    """

    scaling: ColumnScaling
    centres: Centres

    def save(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        features = list(self.scaling.deviations)
        assigned_df = assign(
            self.scaling.apply(filter_finite_rows(batch_df, features)),
            features,
            self.centres,
        )
        stats_df = assigned_df.select(
            "cluster",
            lit(1).alias("n_rows"),
            col("sq_distance").alias("mean_sq_distance"),
        )
        previous_df = self.table.read(before=batch_id)
        if previous_df is not None:
            stats_df = stats_df.unionByName(previous_df)
        weighted_mean = F.sum(col("n_rows") * col("mean_sq_distance")) / F.sum("n_rows")
        totals_df = stats_df.groupBy("cluster").agg(
            F.sum("n_rows").alias("n_rows"), weighted_mean.alias("mean_sq_distance")
        )
        return self.table.replace(totals_df, batch_id)
