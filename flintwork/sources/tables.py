"""Input tables for the built-in jobs, each stored as a Parquet file or folder named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

MAX_FILES_PER_BATCH = 1000
# By default, a file stream skips new files whose modification time is over a week older than the latest file's.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

# Timestamps are timezone-naive and represent UTC.
SCHEMAS = {
    "people": "id string, name string, age bigint, height bigint",
    "cities": "name string, city string",
    "edges": "src string, dst string, relationship string",
    "numbers": "value bigint",
    "csv_files": "file_name string, content string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double",
    "customer": "c_custkey bigint, c_mktsegment string",
    "stream_lines": (
        "line_id bigint, sender string, arrived_at timestamp_ntz, event_time timestamp_ntz, value string"
    ),
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
    "libsvm_lines": "line_id bigint, line string",
    "feature_rows": "row_id bigint, feature1 double, feature2 double, label int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "snippet_files": "library_id bigint, file_name string, content string",
    "requests": "request_id bigint, library_id bigint, submitted_at timestamp_ntz, request string",
    "model_replies": "request_id bigint, stage string, seq bigint, sent_at timestamp_ntz, content string",
    "run_messages": "run_id bigint, seq bigint, sent_at timestamp_ntz, content string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a table's files as a stream, in no particular order. Fails if the table is missing."""
    schema = read_table(spark, data_dir, table_name).schema
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    # The file stream source rejects a single-file path, but accepts a glob that matches a file or a folder.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
