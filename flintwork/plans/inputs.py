"""Input readers shared by several job modules."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from flintwork.operators.conversion.catalog import build_catalog
from flintwork.operators.ml.feature_index import FeatureIndex
from flintwork.operators.ml.logistic import BINARY_CLASSES
from flintwork.operators.ml.scaling import filter_finite_rows
from flintwork.sizing import repartition_if_small
from flintwork.sources import libsvm
from flintwork.sources.tables import read_table
from flintwork.storage import persisted

POINT_FEATURES = ("feature1", "feature2")


@dataclass(frozen=True)
class LibsvmVectors:
    """Valid LIBSVM lines as ``line_id``, ``label`` and ``features``, plus the metadata needed for training.

    Vector positions are defined by ``index``.
    """

    rows: DataFrame
    index: FeatureIndex
    n_lines: int
    n_binary: int

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, path: str | None = None
    ) -> "LibsvmVectors":
        """Materialize the vectors in shared storage to avoid reparsing during training or after executor loss."""
        with persisted(read_libsvm_examples(spark, data_dir, path=path)) as examples:
            binary_count = count_if(col("label").isin(*BINARY_CLASSES))
            size, n_lines, n_binary = examples.agg(
                libsvm.max_feature_index(), count("*"), binary_count
            ).first()
            index = FeatureIndex.of(examples, size)
            rows = libsvm.materialize_features(index.renumber(examples), len(index))
        return cls(rows, index, n_lines, n_binary)


def read_libsvm_examples(
    spark: SparkSession, data_dir: str, size: int | None = None, path: str | None = None
) -> DataFrame:
    """Parse the valid lines from ``libsvm_lines``, or from the text files at ``path``.

    Parsing is expensive, so avoid recomputing the result.
    """
    lines = (
        read_table(spark, data_dir, "libsvm_lines")
        if path is None
        else libsvm.read_lines(spark, path)
    )
    return libsvm.parse_valid_lines(repartition_if_small(lines), size)


def read_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``feature_rows`` whose features are all non-null and finite."""
    return filter_finite_rows(
        read_table(spark, data_dir, "feature_rows"), POINT_FEATURES
    )


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snippet catalog for all libraries in ``snippet_files``."""
    return build_catalog(read_table(spark, data_dir, "snippet_files"))
