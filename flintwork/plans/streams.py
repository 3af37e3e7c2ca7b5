"""Streaming jobs run over stored tables, and their batch counterparts.

These functions feed a whole table to a ``flintwork.streaming`` job and return its saved output. Reruns with
the same ``output`` are incremental: they process only the files added to the table since the last run.
To run the same job on live data, pass a live stream to its ``run`` method instead.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flintwork.operators.conversion.catalog import build_catalog_listings
from flintwork.operators.ml.centres import compute_group_centres
from flintwork.operators.ml.libsvm_classifier import LibsvmClassifier
from flintwork.operators.ml.logistic import Training, fit_binary
from flintwork.operators.ml.scaling import ColumnScaling
from flintwork.operators.words import count_words, estimate_vocabulary
from flintwork.plans.inputs import (
    POINT_FEATURES,
    LibsvmVectors,
    read_catalog,
    read_valid_points,
)
from flintwork.sources.literals import empty_table
from flintwork.sources.parquet import overwrite_parquet
from flintwork.sources.tables import read_table, stream_table
from flintwork.storage import Folder, resolve_output_path
from flintwork.streaming import conversion, scoring, windows
from flintwork.streaming import word_counts as counting
from flintwork.streaming.fixed_table import BucketedLookupTable
from flintwork.streaming.job import StreamJob
from flintwork.streaming.replay import (
    hourly_deliveries,
    replay_in_order,
    replay_in_parts,
)
from flintwork.streaming.sources import socket_lines

# Minimum number of micro-batches when replaying a table to a job that publishes running results.
PARTS = 3
MESSAGE_COLUMNS = ("run_id", "seq", "content")

Longest = tuple[int, str]


def keep_longest(left: Longest, right: Longest) -> Longest:
    """Sum two counts and keep the longer line. Ties go to the lexicographically smaller line."""
    return left[0] + right[0], min(
        left[1], right[1], key=lambda line: (-len(line), line)
    )


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in all stored lines as a batch job, with the same tokenization as the streaming jobs."""
    return count_words(_read_stream_lines(spark, data_dir, "value"))


def window_vocabulary_approx(
    spark: SparkSession, data_dir: str, window: str = "5 minutes"
) -> DataFrame:
    """Estimate the distinct word count per arrival-time window, to size the state of the word count streams."""
    lines_df = _read_stream_lines(spark, data_dir, "arrived_at", "value")
    windowed_df = lines_df.withColumn(
        "window_start", F.window("arrived_at", window)["start"]
    )
    return estimate_vocabulary(windowed_df, ["window_start"])


def window_count_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill all five-minute window counts, including late lines, and overwrite the saved counts."""
    counts_df = windows.count_by_window(
        _read_stream_lines(spark, data_dir, "event_time")
    )
    return overwrite_parquet(
        counts_df, resolve_output_path(spark, output, "window-counts")
    )


def stream_batch_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, preview_rows: int = 0
) -> DataFrame:
    """Count the words in the line stream separately for each second of arrival time."""
    job = counting.PerBatchWordCounts(
        spark, _resolve_output_path(spark, output), preview_rows=preview_rows
    )
    return _run_stream_job(job, data_dir, "stream_lines", "arrived_at", "value")


def stream_running_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, preview_rows: int = 0
) -> DataFrame:
    """Maintain a running count per word and publish the full table after each micro-batch."""
    job = counting.RunningWordCounts(
        spark, _resolve_output_path(spark, output), preview_rows=preview_rows
    )
    return replay_in_parts(_read_stream_lines(spark, data_dir, "value"), job, PARTS)


def stream_word_counts_to_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running word counts in Parquet across restarts, upserting only the counts that changed.

    The job is restarted before the last part of the replay. Final counts are published to the ``current`` subfolder.
    """
    job = counting.UpsertedWordCounts(spark, _resolve_output_path(spark, output))
    replay_in_parts(
        _read_stream_lines(spark, data_dir, "value"), job, PARTS, per_run=PARTS - 1
    )
    return job.publish()


def stream_sliding_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, preview_rows: int = 0
) -> DataFrame:
    """Count words over a 30-second arrival-time window that slides every 10 seconds."""
    job = counting.SlidingWordCounts(
        spark, _resolve_output_path(spark, output), preview_rows=preview_rows
    )
    return _run_stream_job(job, data_dir, "stream_lines", "arrived_at", "value")


def stream_socket_word_counts(
    spark: SparkSession,
    host: str,
    port: int,
    running: bool = False,
    seconds: int | None = None,
) -> None:
    """Print word counts from a live socket every second, either per micro-batch or as ``running`` totals."""
    if running:
        job = counting.RunningWordCounts(
            spark, _resolve_output_path(spark, None), preview_rows=20
        )
    else:
        job = counting.PerBatchWordCounts(
            spark, _resolve_output_path(spark, None), preview_rows=10
        )
    job.run(socket_lines(spark, host, port), seconds=seconds)


def stream_frequent_words_approx(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    support: float = 0.001,
) -> DataFrame:
    """Track frequent words approximately, using bounded state that does not grow with the vocabulary."""
    job = counting.FrequentWords(spark, _resolve_output_path(spark, output), support)
    return replay_in_parts(_read_stream_lines(spark, data_dir, "value"), job, PARTS)


def stream_window_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count lines per five-minute event-time window with a ten-minute watermark, replaying hourly batches."""
    job = windows.WindowCounts(spark, _resolve_output_path(spark, output))
    return replay_in_order(
        _read_stream_lines(spark, data_dir, "arrived_at", "event_time"),
        job,
        hourly_deliveries("arrived_at"),
    )


def stream_late_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the lines dropped from the five-minute counts because they are late or have no event time."""
    job = windows.LateLines(spark, _resolve_output_path(spark, output))
    return replay_in_order(
        _read_stream_lines(spark, data_dir, "line_id", "arrived_at", "event_time"),
        job,
        hourly_deliveries("arrived_at"),
    )


def stream_event_sliding_sums(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count events and sum their values by type over a 30-second window that slides every 10 seconds."""
    job = windows.SlidingSums(
        spark, _resolve_output_path(spark, output), time="ts", by=["event_type"]
    )
    return _run_stream_job(job, data_dir, "events", "ts", "event_type", "value")


def stream_user_reduce_window(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    function: Callable[[Longest, Longest], Longest] = keep_longest,
) -> DataFrame:
    """Reduce each sender's lines over a sliding window. By default, return the line count and longest line."""
    value_cols = {"n_lines": lit(1).cast("bigint"), "longest": col("value")}
    job = windows.SlidingReduce(
        spark,
        _resolve_output_path(spark, output),
        function,
        "arrived_at",
        ["sender"],
        value_cols,
    )
    return _run_stream_job(
        job, data_dir, "stream_lines", "arrived_at", "sender", "value"
    )


def stream_logistic_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    iterations: int = Training.iterations,
    penalty: float = Training.penalty,
) -> DataFrame:
    """Train the classifier once and save it, then score LIBSVM lines as they arrive."""
    output_path = _resolve_output_path(spark, output)
    model_dir = Folder(spark, output_path) / "model"
    job = scoring.LogisticScoring(spark, output_path, model_dir.path)
    if not LibsvmClassifier.is_saved(model_dir):
        vectors = LibsvmVectors.load(spark, data_dir)
        if not vectors.n_lines:
            return empty_table(spark, job.schema)
        if not vectors.n_binary:
            raise ValueError(
                "no line is labelled 0 or 1, so there is nothing to train on"
            )
        LibsvmClassifier(
            fit_binary(vectors.rows, Training(iterations, penalty)), vectors.index
        ).save(model_dir)
    return _run_stream_job(job, data_dir, "libsvm_lines", "line_id", "line")


def stream_cluster_sizes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the scaler and per-label centres once, then update each cluster's size and spread as points arrive."""
    points_df = read_valid_points(spark, data_dir)
    scaler = ColumnScaling.fit(points_df, POINT_FEATURES)
    centres = compute_group_centres(scaler.apply(points_df), POINT_FEATURES, "label")
    job = scoring.ClusterSizes(
        spark, _resolve_output_path(spark, output), scaler, centres
    )
    return _run_stream_job(job, data_dir, "feature_rows", *POINT_FEATURES)


def stream_selection_prompts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build selection prompts for incoming requests, using catalog listings that are computed once."""
    listings_lookup = BucketedLookupTable(
        build_catalog_listings(read_catalog(spark, data_dir)), "library_id"
    )
    job = conversion.SelectionPrompts(
        spark, _resolve_output_path(spark, output), listings_lookup
    )
    return _run_stream_job(
        job, data_dir, "requests", "request_id", "library_id", "request"
    )


def stream_generation_prompts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each request's generation prompt exactly once, as soon as its selection reply arrives."""
    requests_lookup = BucketedLookupTable(
        read_table(spark, data_dir, "requests"), "request_id"
    )
    catalog_lookup = BucketedLookupTable(read_catalog(spark, data_dir), "library_id")
    job = conversion.GenerationPrompts(
        spark, _resolve_output_path(spark, output), requests_lookup, catalog_lookup
    )
    return _run_stream_job(
        job, data_dir, "model_replies", "request_id", "stage", "seq", "content"
    )


def stream_message_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route incoming messages by prefix into one Parquet folder per kind."""
    job = conversion.MessageRouting(spark, _resolve_output_path(spark, output))
    return _run_stream_job(job, data_dir, "run_messages", *MESSAGE_COLUMNS)


def stream_run_code(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep each run's code up to date, handling out-of-order chunks, duplicates and restarts."""
    job = conversion.RunCode(spark, _resolve_output_path(spark, output))
    return replay_in_parts(
        read_table(spark, data_dir, "run_messages").select(*MESSAGE_COLUMNS), job, PARTS
    )


def stream_run_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each run's phase, prompts and selection size as its messages arrive."""
    job = conversion.RunStatus(spark, _resolve_output_path(spark, output))
    return _run_stream_job(job, data_dir, "run_messages", *MESSAGE_COLUMNS)


def _run_stream_job(
    job: StreamJob, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Stream the table's files through ``job`` and return its result. The checkpoint tracks processed files."""
    job.drain(stream_table(job.spark, data_dir, table_name).select(*columns))
    return job.result()


def _read_stream_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_lines").select(*columns)


def _resolve_output_path(spark: SparkSession, output: str | None) -> str:
    return resolve_output_path(spark, output, "stream")
