"""Windowed line counts for files arriving in an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType

from flintwork.streaming.sources import (
    read_text_stream,
    read_parquet_stream,
    with_arrival_time,
)
from flintwork.streaming.windows import (
    COUNT_WATERMARK_DELAY,
    COUNT_WINDOW_DURATION,
    WindowCounts,
)


def count_folder_windows(
    spark: SparkSession,
    input_path: str,
    time: str | None,
    output_path: str,
    window_duration: str = COUNT_WINDOW_DURATION,
    watermark_delay: str = COUNT_WATERMARK_DELAY,
    interval: str | None = None,
    seconds: int | None = None,
) -> DataFrame:
    """Append ``n_lines`` for each closed window to Parquet under ``output_path`` and return all saved counts.

    ``input_path`` receives Parquet files with the event-time column ``time``; rows with a null timestamp are skipped.
    If ``time`` is None, the input is plain text and each line is assigned its processing time. A window is final
    once the watermark (the maximum event time minus ``watermark_delay``) reaches its end.

    Without a trigger ``interval``, the job processes the available files and stops. Otherwise it keeps running, for
    at most ``seconds`` if set. Rerunning with the same ``output_path`` reads only new files.
    """
    # Read all pending files in one batch. Spark would otherwise split a backlog by modification time, so newer events
    # could be processed first and make older ones late. State is one count per window, regardless of batch size.
    if time is None:
        events_df = with_arrival_time(
            read_text_stream(spark, input_path, files_per_batch=None), "time"
        )
    else:
        schema = StructType().add(time, TimestampNTZType())
        events_df = read_parquet_stream(
            spark, input_path, schema, files_per_batch=None
        ).toDF("time")
    job = WindowCounts(spark, output_path, window_duration, watermark_delay, "time")
    job.run(events_df, interval, seconds)
    return job.result()
