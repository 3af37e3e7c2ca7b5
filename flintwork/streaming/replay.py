"""Replay a stored table through a streaming job when its file layout does not match the required batches.

Jobs that do not depend on batch boundaries stream the table's files directly. Here, each call stages any new files
as deliveries (partitions of the input) under the job's directory and feeds them to the job one at a time. An
interrupted replay resumes, rerunning a completed one is a no-op, and rows added later are read exactly once.
"""

import re
from collections.abc import Callable
from itertools import batched, count
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, monotonically_increasing_id, unix_seconds

from flintwork.functions.clock import ntz_to_timestamp
from flintwork.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS, MAX_FILES_PER_BATCH
from flintwork.storage import Folder
from flintwork.streaming.job import StreamJob

SECONDS_PER_HOUR = 3600
# Every batch lists the inbox, so stop the query and archive the inbox after this many deliveries to limit listing cost.
DELIVERIES_PER_RUN = 100


def hourly_deliveries(time_column: str) -> Column:
    """Return an expression that assigns one delivery number per wall-clock hour, in chronological order."""
    return floor(unix_seconds(ntz_to_timestamp(col(time_column))) / SECONDS_PER_HOUR)


def round_robin_deliveries(num_deliveries: int) -> Column:
    """Return an expression that assigns rows to evenly sized deliveries, round-robin in read order."""
    return monotonically_increasing_id() % num_deliveries


def replay_in_order(
    source_df: DataFrame, job: StreamJob, delivery_number: Column
) -> DataFrame:
    """Replay a projection of a Parquet table through ``job``, one batch per ``delivery_number`` in ascending order."""

    def assign_deliveries(df: DataFrame) -> DataFrame:
        # Rebalance to avoid writing one file per task per delivery. Large deliveries are still split.
        return df.withColumn("delivery", delivery_number).hint("rebalance", "delivery")

    return _replay(source_df, job, assign_deliveries, DELIVERIES_PER_RUN)


def replay_in_parts(
    source_df: DataFrame,
    job: StreamJob,
    num_parts: int,
    per_run: int = DELIVERIES_PER_RUN,
) -> DataFrame:
    """Replay a projection of a Parquet table in at least ``num_parts`` unordered batches.

    The query restarts after every ``per_run`` parts.
    """

    def assign_deliveries(df: DataFrame) -> DataFrame:
        return df.withColumn("delivery", round_robin_deliveries(num_parts))

    return _replay(
        source_df,
        job,
        assign_deliveries,
        per_run,
        maxFilesPerTrigger=MAX_FILES_PER_BATCH,
    )


def _replay(
    source_df: DataFrame,
    job: StreamJob,
    assign_deliveries: Callable[[DataFrame], DataFrame],
    per_run: int,
    **options: int,
) -> DataFrame:
    root = Folder(job.spark, job.folder) / "replay"
    inbox = (root / "inbox").create()
    archive = (root / "delivered").create()
    pending = [
        (load_dir / name, inbox / f"{load_id}-{_parse_delivery_number(name)}")
        for load_id, load_dir in enumerate(
            _stage_loads(source_df, root, assign_deliveries)
        )
        for name in sorted(load_dir.subfolders(), key=_parse_delivery_number)
    ]
    if not (pending or inbox.subfolders() or archive.subfolders()):
        (inbox / "empty").write(source_df.limit(0).write)

    reader = job.spark.readStream.schema(source_df.schema).options(
        recursiveFileLookup=True, **NO_FILE_AGE_LIMIT_OPTIONS, **options
    )
    for deliveries in list(batched(pending, per_run)) or [()]:
        with job.running(reader.parquet(inbox.path)) as process_available:
            if inbox.subfolders():
                process_available()
            for staged_dir, target_dir in deliveries:
                staged_dir.move_to(target_dir)
                process_available()
        for name in inbox.subfolders():
            (inbox / name).move_to(archive / name)
    return job.result()


def _stage_loads(
    source_df: DataFrame,
    root: Folder,
    assign_deliveries: Callable[[DataFrame], DataFrame],
) -> list[Folder]:
    """Stage any new source files as an incremental load and return all committed loads, oldest first."""
    load_dirs, new_files = [], set(source_df.inputFiles())
    for load_id in count():
        load_dir = root / f"load-{load_id}"
        manifest = root / f"load-{load_id}.txt"
        if not load_dir.is_written():
            break
        load_dirs.append(load_dir)
        new_files -= set(manifest.read_text().split("\n"))
    if not new_files:
        return load_dirs
    if load_dirs:
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(url)) for url in new_files
        ]
        source_df = source_df.sparkSession.read.schema(source_df.schema).parquet(
            *escaped_paths
        )
    manifest.write_text("\n".join(sorted(new_files)))
    load_dir.write(
        assign_deliveries(source_df).write.partitionBy("delivery").mode("overwrite")
    )
    return [*load_dirs, load_dir]


def _parse_delivery_number(folder_name: str) -> int:
    return int(folder_name.partition("=")[2])
