"""Read LIBSVM text: one example per line, a label followed by ``index:value`` pairs with ascending 1-based indices.

Spark's built-in reader fails on the first malformed line and does not track each row's source line. This
parser reports why each invalid line was rejected, preserves the other columns, and supports streaming.
"""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    col,
    format_string,
    get,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    raise_error,
    regexp_extract_all,
    size,
    sort_array,
    substring_index,
    transform,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from flintwork.functions.evaluation import with_pushdown_barrier
from flintwork.functions.numbers import is_finite
from flintwork.functions.vectors import build_sparse_struct, to_vector
from flintwork.storage import materialize

MAX_INDEX = 2**31 - 1
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
LABEL_PATTERN = rf"\A{NUMBER_PATTERN}\z"
FEATURE_PAIRS_PATTERN = rf"\A[^ ]++(?: ++[0-9]++:{NUMBER_PATTERN})*+\z"


def read_libsvm(
    spark: SparkSession, path: str, num_features: int | None = None
) -> DataFrame:
    """Read valid lines as ``label`` and sparse ``features``. Passing ``num_features`` avoids an extra scan."""
    examples_df = parse_valid_lines(spark.read.text(path).toDF("line"), num_features)
    return with_features(
        examples_df,
        infer_vector_size(examples_df) if num_features is None else num_features,
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per ``line``, with a unique but non-consecutive ``line_id``."""
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"), col("value").alias("line")
    )


def parse_valid_lines(
    lines_df: DataFrame, num_features: int | None = None
) -> DataFrame:
    """Replace ``line`` with its parsed ``label``, ``indices`` and ``values``, dropping invalid lines.

    If ``num_features`` is set, a valid line with a larger index fails the job: it does not fit the vector,
    and dropping it would lose valid data.
    """
    valid_df = _parse(lines_df).filter(col("reason").isNull()).drop("line", "reason")
    if num_features is None:
        return valid_df
    max_index = array_max("indices")
    index_error = raise_error(
        format_string(f"index %d does not fit the given size {num_features}", max_index)
    )
    return valid_df.withColumn(
        "indices", when(max_index > num_features, index_error).otherwise(col("indices"))
    )


def find_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return invalid lines with the first ``reason`` that applies: ``label``, ``pair``, ``index`` or ``order``."""
    return (
        _parse(lines_df)
        .filter(col("reason").isNotNull())
        .select(*lines_df.columns, "reason")
    )


def max_feature_index() -> Column:
    """Return an aggregate expression for the largest index in valid lines, which is the required vector size."""
    return zeroifnull(F.max(array_max("indices")))


def infer_vector_size(examples_df: DataFrame) -> int:
    return examples_df.agg(max_feature_index()).first()[0]


def entries(examples_df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Explode each pair into a row of ``place`` (order in the line), ``position`` (0-based index) and ``value``.

    A line without pairs produces one row in which all three are null.
    """
    pairs_df = examples_df.select(
        *passthrough_cols,
        posexplode_outer(arrays_zip("indices", "values")).alias("place", "pair"),
    )
    position = (col("pair.indices") - 1).alias("position")
    return pairs_df.select(
        *passthrough_cols, "place", position, col("pair.values").alias("value")
    )


def with_features(examples_df: DataFrame, num_features: int) -> DataFrame:
    """Replace ``indices`` and ``values`` with a sparse ``features`` vector, truncated to ``num_features``."""
    return _with_vector_struct(examples_df, num_features).withColumn(
        "features", to_vector(col("features"))
    )


def materialize_features(examples_df: DataFrame, num_features: int) -> DataFrame:
    """Like ``with_features``, but materialized in shared storage. Vectors load from Parquet without conversion."""
    schema = StructType(
        [
            *examples_df.drop("indices", "values").schema,
            StructField("features", VectorUDT()),
        ]
    )
    return materialize(_with_vector_struct(examples_df, num_features), schema)


def _with_vector_struct(examples_df: DataFrame, num_features: int) -> DataFrame:
    zero_based_indices = transform(
        F.filter("indices", lambda index: index <= num_features),
        lambda index: index - 1,
    )
    # Spark ML rejects zero-length vectors, so use a size of at least 1.
    vector_struct = build_sparse_struct(
        max(num_features, 1), col("indices"), F.slice("values", 1, size("indices"))
    )
    return (
        examples_df.withColumn("indices", zero_based_indices)
        .withColumn("features", vector_struct)
        .drop("indices", "values")
    )


def _parse(lines_df: DataFrame) -> DataFrame:
    """Parse and validate lines, skipping null, empty and comment lines. ``reason`` is null for valid lines."""
    trimmed_line = trim("line")
    label_token = substring_index(trimmed_line, " ", 1)
    parsed_cols = with_pushdown_barrier(
        label=when(label_token.rlike(LABEL_PATTERN), label_token.try_cast("double")),
        indices=regexp_extract_all(trimmed_line, lit(" ([0-9]++):"), 1).try_cast(
            "array<int>"
        ),
        values=regexp_extract_all(trimmed_line, lit(":([^ ]++)"), 1).try_cast(
            "array<double>"
        ),
        _only_pairs=trimmed_line.rlike(FEATURE_PAIRS_PATTERN),
    )
    indices = col("indices")
    has_index_overflow = (size(indices) > 0) & get(sort_array(indices), 0).isNull()
    reason = (
        when(col("label").isNull() | ~is_finite("label"), "label")
        .when(
            ~col("_only_pairs")
            | ~is_finite(array_min("values"))
            | ~is_finite(array_max("values")),
            "pair",
        )
        .when(has_index_overflow | (array_min(indices) < 1), "index")
        .when(indices != sort_array(array_distinct(indices)), "order")
    )
    parsed_df = lines_df.filter(
        (trimmed_line != "") & ~trimmed_line.startswith("#")
    ).select("*", parsed_cols)
    return parsed_df.withColumn("reason", reason).drop("_only_pairs")
