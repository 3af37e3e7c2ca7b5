"""Time window aggregations. Windows are epoch-aligned, with an inclusive start and an exclusive end."""

import math
from abc import abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from flintwork.functions.clock import (
    EPOCH,
    MICROSECOND,
    timestamp_to_ntz,
    ntz_to_timestamp,
)
from flintwork.functions.numbers import is_finite
from flintwork.operators.user_functions import reduce_within_partitions
from flintwork.streaming.batch_table import BATCH_ID_COLUMN, BatchTable, MergeFunction
from flintwork.streaming.job import FileSinkJob, TableJob

WINDOW_BOUND_COLUMNS = ("window_start", "window_end")
COUNT_WINDOW_DURATION = "5 minutes"
COUNT_WATERMARK_DELAY = "10 minutes"
# Spark's watermark starts at 1970, so earlier events would be treated as late. To avoid this, timestamps are shifted
# forward by this offset (about 70,000 years, rounded down to whole windows) during aggregation.
WATERMARK_HEADROOM_MICROS = 2**61


def count_by_window(
    lines_df: DataFrame,
    window_duration: str = COUNT_WINDOW_DURATION,
    watermark_delay: str | None = None,
    time: str = "event_time",
) -> DataFrame:
    """Compute ``n_lines`` per tumbling window of the wall-clock timestamp column ``time``.

    For streaming input, ``watermark_delay`` sets the watermark.
    """
    window_micros_sql = f"(INTERVAL '{window_duration}' div {MICROSECOND})"
    offset = expr(
        f"{WATERMARK_HEADROOM_MICROS} div {window_micros_sql} * {window_micros_sql}"
    )

    def shift_timestamp(timestamp: Column, micros: Column) -> Column:
        return timestamp_micros(unix_micros(timestamp) + micros)

    shifted_df = lines_df.select(
        shift_timestamp(ntz_to_timestamp(col(time)), offset).alias("time")
    )
    if watermark_delay is not None:
        shifted_df = shifted_df.withWatermark("time", watermark_delay)
    counts_df = shifted_df.groupBy(F.window("time", window_duration)).agg(
        count("*").alias("n_lines")
    )
    bounds = [
        timestamp_to_ntz(shift_timestamp(col("window")[bound], -offset))
        for bound in ("start", "end")
    ]
    return counts_df.select(
        *[bound.alias(name) for bound, name in zip(bounds, WINDOW_BOUND_COLUMNS)],
        "n_lines",
    )


def pane_start(time: str, window_seconds: int, slide_seconds: int) -> Column:
    """Return the start of the pane containing ``time``.

    Sliding windows consist of whole panes, so rows are pre-aggregated per pane and only the aggregates are replicated.
    """
    return F.window(time, f"{math.gcd(window_seconds, slide_seconds)} seconds")["start"]


def explode_panes_to_windows(
    panes_df: DataFrame, window_seconds: int, slide_seconds: int
) -> DataFrame:
    """Replicate each row for every window containing its ``pane``, replacing that column with the window bounds."""
    exploded_df = panes_df.withColumn(
        "pane",
        F.window("pane", f"{window_seconds} seconds", f"{slide_seconds} seconds"),
    )
    bounds = [
        col("pane")[bound].alias(name)
        for bound, name in zip(("start", "end"), WINDOW_BOUND_COLUMNS)
    ]
    return exploded_df.select(*bounds, *panes_df.drop("pane").columns)


@dataclass
class WindowCounts(FileSinkJob):
    """Counts lines per tumbling window of the ``time`` column and appends each window once, after it closes.

    A window closes when the watermark (the maximum event time of earlier batches minus ``lateness``) reaches its
    end. Lines that arrive after that are dropped; use ``LateLines`` to capture them.
    """

    window: str = COUNT_WINDOW_DURATION
    lateness: str = COUNT_WATERMARK_DELAY
    time: str = "event_time"

    schema = "window_start timestamp_ntz, window_end timestamp_ntz, n_lines bigint"
    # By default, Spark filters late rows using the previous batch's watermark to support chained stateful operators.
    settings = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_by_window(stream_df, self.window, self.lateness, self.time)


@dataclass
class LateLines(TableJob):
    """Records the lines that ``WindowCounts`` drops from the same batches, along with the drop reason.

    Spark reports only the number of dropped rows, so this job tracks the maximum event time itself in a
    single-row table. It needs no other state.
    """

    window: str = COUNT_WINDOW_DURATION
    lateness: str = COUNT_WATERMARK_DELAY

    @cached_property
    def progress(self) -> BatchTable:
        return BatchTable(self._subfolder("progress"))

    def save(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        event_time = col("event_time")
        previous_df = self.progress.read(before=batch_id)
        previous_max_time = (
            lit(None).cast("timestamp_ntz")
            if previous_df is None
            else previous_df.scalar()
        )
        batch_max_df = batch_df.agg(F.max(event_time).alias("greatest"))
        self.progress.replace(
            batch_max_df.withColumn(
                "greatest", greatest("greatest", previous_max_time)
            ),
            batch_id,
        )

        # ``F.window`` drops rows with a null timestamp, so substitute a placeholder that never reaches the output.
        window = F.window(coalesce(event_time, expr(EPOCH)), self.window)
        watermark = previous_max_time - expr(f"INTERVAL '{self.lateness}'")
        reason = when(event_time.isNull(), "no_time").when(
            col("window_end") <= col("watermark"), "late"
        )
        dropped_df = (
            batch_df.withColumns(
                {
                    "window_end": when(event_time.isNotNull(), window["end"]),
                    "watermark": watermark,
                }
            )
            .select("line_id", reason.alias("reason"), "window_end", "watermark")
            .filter(col("reason").isNotNull())
        )
        return self.table.append(dropped_df, batch_id)


class WindowJob(TableJob):
    """Aggregates over windows of ``window_seconds`` on the ``time`` column without dropping late data.

    A window stays open until an event at or after its end is seen. Each batch merges its aggregates with the previous
    batch's open windows, so later batches never reprocess a closed window. Rows that arrive for a closed window are
    stored as ``late`` corrections, and only the affected time range is merged on read.
    """

    time: str
    window_seconds: int
    start_column: ClassVar[str] = "window_start"

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Keep only the rows that contribute to a window, since other rows must not close one."""

    @abstractmethod
    def partial(self, batch_df: DataFrame) -> DataFrame:
        """Compute a batch's partial aggregates, which may have multiple rows per window and key."""

    @abstractmethod
    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per window and key."""

    @property
    def merge(self) -> MergeFunction:
        return lambda df, last_id: df.filter(
            ~self._is_open | (col(BATCH_ID_COLUMN) == last_id)
        ).drop(BATCH_ID_COLUMN)

    def save(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        partials_df = self.partial(batch_df)
        previous_cutoff = lit(None).cast("timestamp_ntz")
        if batch_id:
            open_df = self.table.appended(batch_id - 1).filter(self._is_open)
            partials_df = partials_df.union(open_df.select(partials_df.columns))
            previous_cutoff = open_df.agg(F.max("closed_to")).scalar()
        batch_cutoff = batch_df.agg(F.max(self.time)).scalar() - expr(
            f"INTERVAL {self.window_seconds} SECONDS"
        )
        is_late = coalesce(col(self.start_column) <= previous_cutoff, lit(False))
        flagged_df = self.combine(partials_df).withColumns(
            {"closed_to": greatest(batch_cutoff, previous_cutoff), "late": is_late}
        )
        return self.table.append(flagged_df, batch_id).drop("closed_to", "late")

    def result(self) -> DataFrame:
        output_df = super().result()
        window_start = col(self.start_column)
        late_range = (
            output_df.filter("late")
            .agg(F.min(window_start).cast("string"), F.max(window_start).cast("string"))
            .first()
        )
        windows_df = output_df.drop("closed_to", "late")
        if late_range[0] is None:
            return windows_df
        in_late_range = window_start.between(
            *[lit(bound).cast("timestamp_ntz") for bound in late_range]
        )
        return windows_df.filter(~in_late_range).unionByName(
            self.combine(windows_df.filter(in_late_range))
        )

    @property
    def _is_open(self) -> Column:
        return col(self.start_column) > col("closed_to")


@dataclass
class SlidingSums(WindowJob):
    """Counts events and sums their finite ``value`` per key, over sliding windows of ``time``."""

    time: str
    by: Sequence[str]
    window_seconds: int = 30
    slide_seconds: int = 10

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(isnotnull(self.time))

    def partial(self, batch_df: DataFrame) -> DataFrame:
        finite_value = when(is_finite("value"), col("value"))
        panes_df = batch_df.withColumn(
            "pane", pane_start(self.time, self.window_seconds, self.slide_seconds)
        )
        sums_df = panes_df.groupBy("pane", *self.by).agg(
            count("*").alias("n_events"), F.sum(finite_value).alias("total_value")
        )
        return explode_panes_to_windows(
            sums_df, self.window_seconds, self.slide_seconds
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*WINDOW_BOUND_COLUMNS, *self.by).agg(
            *[F.sum(name).alias(name) for name in ("n_events", "total_value")]
        )


@dataclass
class SlidingReduce(WindowJob):
    """Reduces ``values`` per key over sliding windows of ``time`` with a user-defined function.

    ``values`` maps column names to the expressions to reduce; rows where any is null are skipped. The function has
    the same contract as in ``reduce_by_key`` and needs no inverse. Each task pre-aggregates its rows per pane, so
    each row is reduced once rather than once per window.
    """

    function: Callable[[Any, Any], Any]
    time: str
    by: Sequence[str]
    values: Mapping[str, Column]
    window_seconds: int = 30
    slide_seconds: int = 10

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumns(dict(self.values)).dropna(
            subset=[self.time, *self.values]
        )

    def partial(self, batch_df: DataFrame) -> DataFrame:
        panes_df = batch_df.withColumn(
            "pane", pane_start(self.time, self.window_seconds, self.slide_seconds)
        )
        return explode_panes_to_windows(
            self._fold(panes_df, "pane"), self.window_seconds, self.slide_seconds
        ).drop("window_end")

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return self._fold(
            partials_df.repartition("window_start", *self.by), "window_start"
        )

    def _fold(self, df: DataFrame, start_column: str) -> DataFrame:
        return reduce_within_partitions(
            df, self.function, [start_column, *self.by], list(self.values)
        )
