"""Build Spark ML vectors entirely in the JVM."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, struct, to_json
from pyspark.sql.types import StructField, StructType

SPARSE_VECTOR_TYPE = 0


def build_sparse_struct(size: int, indices: Column, values: Column) -> Column:
    """Build Spark's internal sparse vector struct. ``indices`` must be zero-based and ascending."""
    return struct(
        lit(SPARSE_VECTOR_TYPE).cast("tinyint").alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )


def to_vector(vector_struct: Column) -> Column:
    """Convert a vector struct to ``VectorUDT``.

    Spark has no cast for this, but its JSON parser supports the type. Doubles round-trip through JSON losslessly.
    """
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector_struct.alias("vector"))), schema)["vector"]
