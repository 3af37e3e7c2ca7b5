"""Jobs that read, validate and scale training data."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, lit, posexplode

from flintwork.operators.ml.scaling import assemble_and_scale, scale_sparse
from flintwork.plans.inputs import read_libsvm_examples
from flintwork.sizing import repartition_if_small, materialize_if_large
from flintwork.sources import libsvm
from flintwork.sources.literals import empty_table
from flintwork.sources.parquet import overwrite_parquet
from flintwork.sources.tables import read_table
from flintwork.storage import resolve_output_path


def libsvm_scan(
    spark: SparkSession, data_dir: str, size: int | None = None
) -> DataFrame:
    """Return the labels and sparse vectors of valid LIBSVM lines, with one row per explicit entry.

    The vector ``size`` is inferred by default. Specifying it saves a pass over the data.
    """
    examples = read_libsvm_examples(spark, data_dir, size)
    vector_size = lit(size)
    if size is None:
        examples = materialize_if_large(examples)
        vector_size = examples.agg(libsvm.max_feature_index()).scalar()
    entries = libsvm.entries(examples, ["line_id", "label"])
    return entries.select(
        "line_id", "position", "label", "value", vector_size.alias("size")
    )


def libsvm_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine LIBSVM lines that would fail a training job, each with its rejection reason."""
    invalid = libsvm.find_invalid_lines(
        repartition_if_small(read_table(spark, data_dir, "libsvm_lines"))
    )
    return overwrite_parquet(invalid, resolve_output_path(spark, output, "quarantine"))


def libsvm_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale sparse vectors to unit standard deviation, skipping mean centring to preserve sparsity."""
    examples = materialize_if_large(read_libsvm_examples(spark, data_dir))
    return scale_sparse(libsvm.entries(examples, ["line_id"])).select(
        "line_id", "position", "scaled"
    )


def features_assemble_scale(
    spark: SparkSession, data_dir: str, features: Sequence[str] = ("height", "age")
) -> DataFrame:
    """Assemble and scale feature vectors from ``people``, returning one row per person and vector position."""
    people = read_table(spark, data_dir, "people").select("id", *features).dropna()
    if people.isEmpty():
        return empty_table(
            spark, "id string, position int, value double, scaled double"
        )
    vectors = assemble_and_scale(features).fit(people).transform(people)
    pairs = arrays_zip(
        vector_to_array("features").alias("value"),
        vector_to_array("scaled").alias("scaled"),
    )
    return vectors.select("id", posexplode(pairs).alias("position", "pair")).select(
        "id", "position", "pair.*"
    )
