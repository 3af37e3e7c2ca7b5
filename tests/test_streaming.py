"""All lines, replies and messages in these tests are synthetic, including the malformed ones."""

import operator
import time
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from flintwork.operators.ml.libsvm_classifier import LibsvmClassifier
from flintwork.operators.ml.logistic import fit_binary
from flintwork.plans import streams, streams_sql
from flintwork.plans.inputs import LibsvmVectors, read_catalog
from flintwork.sources.tables import SCHEMAS, read_table, stream_table
from flintwork.storage import Folder, materialize, get_shared_root
from flintwork.streaming import windows, word_counts
from flintwork.streaming.batch_table import BatchTable, keep_all, keep_latest
from flintwork.streaming.conversion import GenerationPrompts, RunCode
from flintwork.streaming.fixed_table import BucketedLookupTable
from flintwork.streaming.job import FileSinkJob, print_stream
from flintwork.streaming.lines import SavedLines
from flintwork.streaming.replay import hourly_deliveries, replay_in_order
from flintwork.streaming.scoring import LogisticScoring
from flintwork.streaming.sources import (
    read_text_stream,
    socket_lines,
    with_arrival_time,
)
from tests import awkward_tables
from tests.awkward_tables import at
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    make_dataframe,
    get_physical_plan,
    settings,
    read_stored_rows,
    write_tables,
)


class StreamInputDir:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, folder, schema):
        self.folder = folder / "inbox"
        self.schema = schema
        self.folder.mkdir()
        self.stream = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(self.folder))
        )

    def drop(self, rows):
        # Spark reads files in modification-time order, so each file needs a distinct timestamp.
        time.sleep(0.02)
        pq.write_table(
            make_arrow_table(rows, self.schema),
            self.folder / f"{time.time_ns()}.parquet",
        )


def make_materialized_df(spark, rows, schema):
    return materialize(make_dataframe(spark, rows, schema))


def load_static_tables(spark, data_dir):
    requests = BucketedLookupTable(
        read_table(spark, data_dir, "requests"), "request_id"
    )
    return requests, BucketedLookupTable(read_catalog(spark, data_dir), "library_id")


def make_fail_once_job(job_type, after_saving):
    """Return a job subclass that fails on its first attempt at the second micro-batch."""

    class FailOnceJob(job_type):
        crashed = False

        def save(self, batch_df, batch_id):
            if batch_id != 1 or FailOnceJob.crashed:
                return super().save(batch_df, batch_id)
            FailOnceJob.crashed = True
            if after_saving:
                super().save(batch_df, batch_id)
            raise OSError("power cut")

    return FailOnceJob


def test_source_files_are_processed_exactly_once_across_restarts(
    spark, tmp_path, capsys
):
    input_dir = tmp_path / "watched"
    input_dir.mkdir()
    for file_index, text in enumerate(["same\n\n a\t\r\nsame\rend", "same\n", None]):
        if text is not None:
            (input_dir / f"{file_index}.txt").write_bytes(text.encode())
        SavedLines(spark, str(tmp_path / "job"), preview_rows=2).drain(
            read_text_stream(spark, str(input_dir))
        )
    expected = ["same", "", " a\t", "same", "end", "same"]
    assert_rows_equal(
        SavedLines(spark, str(tmp_path / "job")).result(),
        [(line,) for line in expected],
    )
    stdout = capsys.readouterr().out
    assert stdout.count("Batch") == 2 and "only showing top 2 rows" in stdout


def test_running_job_publishes_results_after_each_new_file(spark, tmp_path):
    input_dir = tmp_path / "watched"
    input_dir.mkdir()
    job = word_counts.RunningWordCounts(spark, str(tmp_path / "job"))
    query = job.start(read_text_stream(spark, str(input_dir)))
    snapshots = []
    try:
        for file_index, text in enumerate(["red blue red\n", "blue  green\n\n"]):
            (tmp_path / "new").write_text(text)
            (tmp_path / "new").rename(input_dir / f"{file_index}.txt")
            query.processAllAvailable()
            query.processAllAvailable()
            snapshots.append(dict(job.result().collect()))
    finally:
        query.stop()
    assert snapshots == [
        {"red": 2, "blue": 1},
        {"red": 2, "blue": 2, "green": 1, "": 2},
    ]


def test_job_stops_after_timeout(spark, tmp_path):
    job = SavedLines(spark, str(tmp_path / "job"))
    job.run(StreamInputDir(spark, tmp_path, "value string").stream, seconds=1)
    assert not spark.streams.active
    with pytest.raises(FileNotFoundError):
        job.result()


def test_arrival_time_is_utc_batch_timestamp(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "value string")
    job = SavedLines(spark, str(tmp_path / "job"))
    source.drop([("a",)])
    job.drain(with_arrival_time(source.stream))
    assert abs(
        job.result().first().arrived_at.replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(minutes=5)


def test_socket_source_is_compatible_with_streaming_jobs(spark, tmp_path):
    # The query is planned but never started, so no connection is opened.
    lines_df = socket_lines(spark, "localhost", 9999)
    assert lines_df.isStreaming and lines_df.dtypes == [
        ("value", "string"),
        ("arrived_at", "timestamp_ntz"),
    ]
    job = word_counts.SlidingWordCounts(spark, str(tmp_path))
    assert job.partial(job.transform(lines_df)).columns == [
        "window_start",
        "window_end",
        "word",
        "n",
    ]


def test_job_rejects_existing_output_without_checkpoint(spark, tmp_path):
    (tmp_path / "output").mkdir()
    with pytest.raises(FileExistsError):
        SavedLines(spark, str(tmp_path)).drain(
            StreamInputDir(spark, tmp_path, "value string").stream
        )


@pytest.mark.parametrize("running", [False, True])
def test_socket_counts_are_printed(spark, tmp_path, monkeypatch, capsys, running):
    # Stub the socket with a file source to avoid opening a port, and wait only until its input is processed.
    source = StreamInputDir(spark, tmp_path, "value string, arrived_at timestamp_ntz")
    source.drop([("kettle kettle", at(0))])
    monkeypatch.setattr(streams, "socket_lines", lambda *_: source.stream)
    monkeypatch.setattr(
        StreamingQuery,
        "awaitTermination",
        lambda query, seconds: query.processAllAvailable(),
    )
    streams.stream_socket_word_counts(spark, "localhost", 9999, running)
    assert "|kettle|  2|" in capsys.readouterr().out


def test_file_sink_appends_stream_to_parquet(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "n int")
    for n in (1, 2):
        source.drop([(n,)])
        FileSinkJob(spark, str(tmp_path / "job")).drain(
            source.stream.selectExpr("n * 10 AS n")
        )
    assert_rows_equal(
        FileSinkJob(spark, str(tmp_path / "job")).result(), [(10,), (20,)]
    )


def test_batches_clean_up_scratch_folders(spark, awkward_dir, tmp_path):
    shared_root = Folder(spark, get_shared_root(spark))
    requests, catalog = load_static_tables(spark, awkward_dir)
    initial_subfolders = shared_root.subfolders()
    GenerationPrompts(spark, str(tmp_path), requests, catalog).drain(
        stream_table(spark, awkward_dir, "model_replies")
    )
    assert shared_root.subfolders() == initial_subfolders


def test_print_stream_writes_to_console_sink(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "value string")
    source.drop([("a",), ("b",), ("a",)])
    query = print_stream(source.stream.groupBy("value").count(), "complete")
    query.processAllAvailable()
    query.stop()
    assert query.recentProgress[0].sink.numOutputRows == 2


def test_per_second_counts_merge_across_batches(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "arrived_at timestamp_ntz, value string")
    source.drop([(at(0), "a b")])
    source.drop([(at(0, 999_999), "a"), (at(0, 1_000_000), "a")])
    job = word_counts.PerBatchWordCounts(spark, str(tmp_path / "job"))
    job.drain(source.stream)
    assert_rows_equal(
        job.result(), [(at(0), "a", 2), (at(0), "b", 1), (at(0, 1_000_000), "a", 1)]
    )


def test_windows_are_emitted_once_after_watermark_passes(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "event_time timestamp_ntz")
    expected = []
    steps = [
        ([1, 4, 5], {}),
        ([14, 2], {}),
        ([21], {0: 3, 5: 1}),
        ([3, 12], {}),
        ([40], {10: 2, 20: 1}),
    ]
    for event_minutes, closed_window_counts in steps:
        source.drop([(at(minute),) for minute in event_minutes])
        job = windows.WindowCounts(spark, str(tmp_path / "job"))
        job.drain(source.stream)
        expected += [
            (at(start), at(start + 5), n) for start, n in closed_window_counts.items()
        ]
        assert_rows_equal(job.result(), expected)


def test_late_lines_match_dropped_rows_in_consecutive_batches(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "line_id bigint, event_time timestamp_ntz")
    for rows in (
        [(1, at(1)), (2, at(15, 7))],
        [(3, at(4)), (4, at(5)), (5, None)],
        [(6, at(60))],
    ):
        source.drop(rows)
    counts_job = windows.WindowCounts(spark, str(tmp_path / "counts"))
    late_lines_job = windows.LateLines(spark, str(tmp_path / "late"))
    counts_job.drain(source.stream)
    late_lines_job.drain(source.stream)
    assert_rows_equal(
        counts_job.result(), [(at(start), at(start + 5), 1) for start in (0, 5, 15)]
    )
    assert_rows_equal(
        late_lines_job.result(),
        [(3, "late", at(5), at(5, 7)), (5, "no_time", None, at(5, 7))],
    )


def test_sliding_windows_handle_out_of_order_rows(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "arrived_at timestamp_ntz, value string")
    for second in (5, 3600, 12):
        source.drop([(at(second / 60), "2")])
    source.drop([])
    expected = [
        (at(start / 60), n)
        for start, n in {-20: 1, -10: 2, 0: 2, 10: 1, 3580: 1, 3590: 1, 3600: 1}.items()
    ]
    for job, count_col in [
        (word_counts.SlidingWordCounts(spark, str(tmp_path / "words")), "n"),
        (
            windows.SlidingSums(spark, str(tmp_path / "sums"), "arrived_at", []),
            "n_events",
        ),
        (
            windows.SlidingReduce(
                spark,
                str(tmp_path / "fold"),
                operator.add,
                "arrived_at",
                [],
                {"n": lit(1)},
            ),
            "n",
        ),
    ]:
        job.drain(source.stream)
        assert_rows_equal(job.result().select("window_start", count_col), expected)


def test_closed_windows_are_not_rewritten_or_shuffled_on_read(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "arrived_at timestamp_ntz, value string")
    for minute in range(4):
        source.drop([(at(minute), "word"), (at(60), None)])
    job = word_counts.SlidingWordCounts(spark, str(tmp_path / "job"))
    job.table.pack_every = 3
    job.drain(source.stream)
    assert [job.table.appended(batch_id).count() for batch_id in range(4)] == [
        3,
        6,
        6,
        6,
    ]
    assert_rows_equal(job.result().select("n"), [(1,)] * 12)
    assert "Exchange" not in get_physical_plan(job.result())


def test_pre_epoch_lines_are_counted_or_reported_as_late(spark, tmp_path):
    def pre_epoch(minutes):
        return datetime(1969, 12, 31, 22) + timedelta(minutes=minutes)

    minute_offsets = [(0, 1), (1, 30), (61, 2), (62, 29), (125, 124), (126, 200)]
    rows = [
        (i, None, pre_epoch(arrived), pre_epoch(sent), "a b")
        for i, (arrived, sent) in enumerate(minute_offsets)
    ]
    tables_dir = write_tables(tmp_path, stream_lines=rows)
    assert streams.stream_sliding_word_counts(spark, tables_dir).agg(
        F.sum("n")
    ).first()[0] == 3 * 2 * len(rows)
    counts_df = streams.stream_window_counts(spark, tables_dir)
    assert_rows_equal(
        counts_df,
        [(pre_epoch(start), pre_epoch(start + 5), 1) for start in (0, 25, 30, 120)],
    )
    assert_rows_equal(
        streams.stream_late_lines(spark, tables_dir),
        [(2, "late", pre_epoch(5), pre_epoch(20))],
    )


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_message_routing", "run_messages"),
        ("stream_run_code", "run_messages"),
        ("stream_word_counts_to_parquet", "stream_lines"),
        ("stream_sliding_word_counts", "stream_lines"),
        ("stream_user_reduce_window", "stream_lines"),
        ("stream_generation_prompts", "model_replies"),
    ],
)
def test_new_files_are_processed_once_when_table_exceeds_broadcast_threshold(
    spark, tmp_path, name, table
):
    rows = awkward_tables.ROWS_BY_TABLE[table]
    tables_dir = write_tables(
        tmp_path / "the tables", **{**awkward_tables.ROWS_BY_TABLE, table: rows[::2]}
    )
    job = getattr(streams, name)
    output_dir = str(tmp_path / "job")
    job(spark, tables_dir, output_dir)
    pq.write_table(
        make_arrow_table(rows[1::2], SCHEMAS[table]),
        f"{tables_dir}/{table}.parquet/later.parquet",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            job(spark, tables_dir, output_dir),
            getattr(streams_sql, name.upper()),
            tables_dir,
        )


def test_published_counts_are_plain_parquet(spark, awkward_dir, tmp_path):
    for _ in range(2):
        streams.stream_word_counts_to_parquet(spark, awkward_dir, str(tmp_path))
    published_df = spark.read.parquet(
        str(tmp_path / "current"), recursiveFileLookup=True
    )
    assert_matches_sql(published_df, streams_sql.WORD_COUNTS, awkward_dir)


def test_replay_stages_one_file_per_batch_from_many_partitions(spark, tmp_path):
    timestamp_col = expr(
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' + INTERVAL 1 HOUR * (id % 4)"
    )
    df = materialize(spark.range(0, 600, 1, 12).select(timestamp_col.alias("at")))
    assert (
        replay_in_order(
            df, SavedLines(spark, str(tmp_path)), hourly_deliveries("at")
        ).count()
        == 600
    )
    assert len(list((tmp_path / "replay").rglob("*.parquet"))) == 4


def test_bucketed_lookup_uses_partition_pruning(spark):
    matched_df = BucketedLookupTable(spark.range(1000), "id").matching(
        spark.range(7, 8).select(col("id").cast("int"))
    )
    assert_rows_equal(matched_df, [(7,)])
    assert "PartitionFilters: [isnotnull(key_bucket" in get_physical_plan(matched_df)


@pytest.mark.parametrize("after_saving", [False, True])
@pytest.mark.parametrize(
    "job_type",
    [
        word_counts.RunningWordCounts,
        word_counts.UpsertedWordCounts,
        word_counts.FrequentWords,
    ],
)
def test_replay_resumes_after_failure_without_data_loss_or_duplicates(
    spark, tmp_path, job_type, after_saving
):
    lines_df = make_materialized_df(
        spark, enumerate(["a b", "a c", "a"]), "number int, value string"
    )
    job_cls = make_fail_once_job(job_type, after_saving)
    with pytest.raises(StreamingQueryException, match="power cut"):
        replay_in_order(lines_df, job_cls(spark, str(tmp_path)), col("number"))
    for _ in range(2):
        result_df = replay_in_order(
            lines_df, job_cls(spark, str(tmp_path)), col("number")
        )
        assert {row[0]: row[1] for row in result_df.collect()} == {
            "a": 3,
            "b": 1,
            "c": 1,
        }


def test_scoring_is_consistent_across_restarts_and_ignores_unseen_features(
    spark, awkward_dir, tmp_path
):
    source = StreamInputDir(spark, tmp_path, "line_id bigint, line string")
    model_path = str(tmp_path / "model")
    vectors = LibsvmVectors.load(spark, awkward_dir)
    LibsvmClassifier(fit_binary(vectors.rows), vectors.index).save(
        Folder(spark, model_path)
    )
    for lines in [(1, "0 1:2"), (2, "broken")], [(3, "7 1:2 2147483647:9")]:
        source.drop(lines)
        job = LogisticScoring(spark, str(tmp_path / "job"), model_path)
        job.drain(source.stream)
    first, second = job.result().orderBy("line_id").collect()
    assert (first.line_id, second.line_id) == (
        1,
        3,
    ) and first.probability == second.probability


def test_run_code_reassembles_out_of_order_chunks_across_blocks(spark, tmp_path):
    # A synthetic run whose chunks span three blocks. Each batch updates one block or contains a duplicate chunk.
    chunks = [(5000, "c"), (0, "a"), (9000, "e"), (5001, "d"), (5000, "c"), (1, "b")]
    messages = [
        (batch_id, 7, seq, f"code:{text}")
        for batch_id, (seq, text) in enumerate(chunks)
    ]
    df = make_materialized_df(
        spark, messages, "number int, run_id bigint, seq bigint, content string"
    )
    job_cls = make_fail_once_job(RunCode, after_saving=True)
    with pytest.raises(StreamingQueryException, match="power cut"):
        replay_in_order(df, job_cls(spark, str(tmp_path)), col("number"))
    assert_rows_equal(
        replay_in_order(df, job_cls(spark, str(tmp_path)), col("number")),
        [(7, 5, "abcde", "abcde")],
    )


def test_prompt_is_emitted_once_despite_duplicate_replies_and_failure(
    spark, awkward_dir, tmp_path
):
    # Synthetic replies: request 1 has a reply in all three batches, and request 2 in the last two.
    replies = [
        (batch_id, request_id, "selection", 0, "{}")
        for request_id in (1, 2)
        for batch_id in range(request_id - 1, 3)
    ]
    df = make_materialized_df(
        spark,
        replies,
        "number int, request_id bigint, stage string, seq bigint, content string",
    )
    job_args = spark, str(tmp_path), *load_static_tables(spark, awkward_dir)
    job_cls = make_fail_once_job(GenerationPrompts, after_saving=True)
    with pytest.raises(StreamingQueryException, match="power cut"):
        replay_in_order(df, job_cls(*job_args), col("number"))
    assert_rows_equal(
        replay_in_order(df, job_cls(*job_args), col("number")).select("request_id"),
        [(1,), (2,)],
    )


def test_order_independent_job_streams_source_files_without_staging(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        result_df = streams.stream_run_status(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(result_df, streams_sql.STREAM_RUN_STATUS, awkward_dir)
    assert Folder(spark, tmp_path).subfolders() == ["checkpoint", "output"]


def assert_frequent_words(result_df, lines, support):
    exact_counts = Counter(
        word for line in lines if line is not None for word in line.split(" ")
    )
    rows = result_df.collect()
    max_error = exact_counts.total() * support / 2
    assert {row.n_words for row in rows} == {exact_counts.total()}
    assert {word for word, n in exact_counts.items() if n > 2 * max_error} <= {
        row.word for row in rows
    }
    assert all(
        exact_counts[row.word] >= max_error
        and 0 <= exact_counts[row.word] - row.estimate <= max_error
        for row in rows
    )


def test_frequent_words(spark, data_dir):
    lines = [line for (line,) in read_stored_rows(data_dir, "stream_lines", "value")]
    assert_frequent_words(
        streams.stream_frequent_words_approx(spark, data_dir), lines, 0.001
    )


def test_frequent_words_state_is_bounded_for_high_cardinality_input(spark, tmp_path):
    lines = [
        " ".join(
            ["steady"] * 25 + [f"{batch}-{i}" for i in range(12) for _ in range(8)]
        )
        for batch in range(5)
    ]
    job = word_counts.FrequentWords(spark, str(tmp_path), support=0.2)
    result_df = replay_in_order(
        make_materialized_df(spark, enumerate(lines), "number int, value string"),
        job,
        col("number"),
    )
    assert_frequent_words(result_df, lines, 0.2)
    assert len(job.table.read().first().counters) == 10


def test_vocabulary_estimates(spark, data_dir):
    words_by_window = defaultdict(list)
    for arrived_at, line in read_stored_rows(
        data_dir, "stream_lines", "arrived_at", "value"
    ):
        if line is not None:
            words_by_window[
                arrived_at.replace(
                    minute=arrived_at.minute // 5 * 5, second=0, microsecond=0
                )
            ] += line.split(" ")
    rows = streams.window_vocabulary_approx(spark, data_dir).collect()
    assert {row.window_start: row.n_words for row in rows} == {
        start: len(words) for start, words in words_by_window.items()
    }
    for row in rows:
        assert row.distinct_estimate == pytest.approx(
            len(set(words_by_window[row.window_start])), rel=0.05, abs=2
        )


def test_backfill_overwrites_existing_counts(spark, sample_dir, awkward_dir, tmp_path):
    streams.window_count_backfill(spark, sample_dir, str(tmp_path))
    expected = streams.window_count_backfill(spark, awkward_dir).collect()
    assert_rows_equal(
        streams.window_count_backfill(spark, awkward_dir, str(tmp_path)), expected
    )


@pytest.mark.parametrize(
    "merge, batch_ids", [(keep_latest(["key"]), (5, 6)), (keep_all, range(7))]
)
def test_compaction_preserves_data_and_removes_only_current_run_folders(
    spark, tmp_path, merge, batch_ids
):
    def make_row(batch_id):
        return "odd" if batch_id % 2 else None, batch_id

    BatchTable(Folder(spark, tmp_path), merge).append(
        make_dataframe(spark, [make_row(0)], "key string, n bigint"), 0
    )
    table = BatchTable(Folder(spark, tmp_path), merge, pack_every=2)
    for batch_id in (1, 2, 3, 3, 4, 5, 6):
        table.append(
            make_dataframe(spark, [make_row(batch_id)], "key string, n bigint"),
            batch_id,
        )
    assert_rows_equal(table.read(), map(make_row, batch_ids))
    assert [[name[-1] for name in tier.subfolders()] for tier in table.tiers] == [
        [*"0456"],
        ["5"],
        ["3"],
        [],
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "packed-1")).drop("batch_id"),
        map(make_row, (4, 5)),
    )


def test_read_ignores_uncommitted_batch(spark, tmp_path):
    table = BatchTable(Folder(spark, tmp_path))
    table.append(spark.range(1), 0)
    uncommitted_dir = tmp_path / "changes" / "batch_id=1"
    uncommitted_dir.mkdir()
    pq.write_table(
        make_arrow_table([(5,)], "id bigint"), uncommitted_dir / "part.parquet"
    )
    assert_rows_equal(table.read(), [(0,)])
    assert table.read(before=0) is None
