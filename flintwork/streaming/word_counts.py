"""Streaming word count jobs."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    lit,
    sort_array,
    struct,
    window,
    zeroifnull,
)

from flintwork.operators.words import count_words, words
from flintwork.streaming.batch_table import MergeFunction, keep_latest
from flintwork.streaming.job import TableJob
from flintwork.streaming.windows import WindowJob, pane_start, explode_panes_to_windows


class _WindowedWordCounts(WindowJob):
    time = "arrived_at"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(self.time, "value").dropna()

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*df.drop("n").columns).agg(F.sum("n").alias("n"))


@dataclass
class PerBatchWordCounts(_WindowedWordCounts):
    """Counts words in tumbling windows of ``window_seconds`` on ``arrived_at``, regardless of trigger boundaries."""

    window_seconds: int = 1

    start_column = "batch_start"

    def partial(self, batch_df: DataFrame) -> DataFrame:
        windowed_df = batch_df.withColumn(
            "batch_start", window(self.time, f"{self.window_seconds} seconds")["start"]
        )
        return words(windowed_df, ["batch_start"]).withColumn(
            "n", lit(1).cast("bigint")
        )


class RunningWordCounts(TableJob):
    """Maintains cumulative word counts and writes the full result table after each micro-batch."""

    output_mode = "complete"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_words(stream_df)


class UpsertedWordCounts(RunningWordCounts):
    """Maintains cumulative counts for a large vocabulary, upserting only the counts each micro-batch changes."""

    output_mode = "update"

    @property
    def merge(self) -> MergeFunction:
        return keep_latest(["word"])


@dataclass
class SlidingWordCounts(_WindowedWordCounts):
    """Counts words in sliding windows on ``arrived_at``, pre-aggregating by pane to count each occurrence once."""

    window_seconds: int = 30
    slide_seconds: int = 10

    def partial(self, batch_df: DataFrame) -> DataFrame:
        panes_df = batch_df.withColumn(
            "pane", pane_start(self.time, self.window_seconds, self.slide_seconds)
        )
        return explode_panes_to_windows(
            count_words(panes_df, ["pane"]), self.window_seconds, self.slide_seconds
        )


@dataclass
class FrequentWords(TableJob):
    """Tracks heavy hitters (words with a relative frequency above ``support``) using bounded state.

    The state is a Misra-Gries summary of ``2 / support`` counters, merged with each batch's exact counts as
    in Agarwal et al., "Mergeable Summaries". Each ``estimate`` undercounts by at most ``support / 2`` times
    ``n_words``, and words with a relative frequency below ``support / 2`` are never reported.
    """

    support: float = 0.001

    def save(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        capacity = math.ceil(2 / self.support)
        counts_df = words(batch_df).withColumn("n", lit(1))
        n_words = counts_df.agg(count("*")).scalar()
        error_bound = lit(0)
        previous_df = self.table.read(before=batch_id)
        if previous_df is not None:
            counts_df = counts_df.unionByName(previous_df.select(inline("counters")))
            n_words += previous_df.select("n_words").scalar()
            error_bound += previous_df.select("shortfall").scalar()

        totals_df = counts_df.groupBy("word").agg(F.sum("n").alias("n"))
        top_counters = sort_array(collect_list(struct("n", "word")), asc=False)
        ranked_df = (
            totals_df.orderBy(desc("n"), "word")
            .limit(capacity + 1)
            .agg(top_counters.alias("leaders"))
        )
        decrement = zeroifnull(get("leaders", capacity)["n"])

        def decrement_counter(counter: Column) -> Column:
            return counter.withField("n", counter["n"] - decrement)

        summary_df = ranked_df.select(
            F.transform(F.slice("leaders", 1, capacity), decrement_counter).alias(
                "counters"
            ),
            n_words.alias("n_words"),
            (error_bound + decrement).alias("shortfall"),
        )
        return self._frequent(self.table.replace(summary_df, batch_id))

    def result(self) -> DataFrame:
        return self._frequent(super().result())

    def _frequent(self, summary_df: DataFrame) -> DataFrame:
        may_be_frequent = col("n") + col("shortfall") > self.support * col("n_words")
        counters_df = summary_df.select(
            inline("counters"), "n_words", "shortfall"
        ).filter(may_be_frequent)
        return counters_df.select("word", col("n").alias("estimate"), "n_words")
