import os
import time
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from flintwork.streaming.folder_counts import count_folder_windows
from flintwork.streaming.lines import SavedLines
from flintwork.streaming.sources import read_text_stream
from tests.support import make_arrow_table, assert_rows_equal

MONTH_SECONDS = 30 * 24 * 3600


def minute(offset):
    return datetime(1970, 1, 1) + timedelta(minutes=offset)


def backdate(path, months):
    os.utime(path, (time.time() - months * MONTH_SECONDS,) * 2)


@pytest.mark.parametrize(
    "runs",
    [
        [[[-31, -1, 0], [0, 4.9], [5, 29, 30, 40]]],
        [[], [[-31], [-1, 0]], [[0, 4.9, 5, 29]], [[30], [40]], []],
    ],
    ids=["one run", "restarts"],
)
def test_closed_window_counts_are_independent_of_batching_and_file_age(
    spark, tmp_path, runs
):
    input_dir = tmp_path / "watched"
    input_dir.mkdir()
    for files in runs:
        for minute_offsets in files:
            file_index = len(os.listdir(input_dir))
            table = make_arrow_table(
                [(minute(offset), None) for offset in minute_offsets],
                "`seen.at` timestamp_ntz, value string",
            )
            pq.write_table(table, input_dir / f"{file_index}.parquet")
            backdate(input_dir / f"{file_index}.parquet", file_index)
        counts_df = count_folder_windows(
            spark, str(input_dir), "seen.at", str(tmp_path / "counts")
        )
    expected_counts = {-35: 1, -5: 1, 0: 3, 5: 1, 25: 1}
    assert_rows_equal(
        counts_df,
        [(minute(start), minute(start + 5), n) for start, n in expected_counts.items()],
    )


def test_text_lines_are_counted_by_arrival_time(spark, tmp_path):
    input_dir = tmp_path / "watched"
    input_dir.mkdir()
    for name, text in {"closed": "a\n\na\n", "open": "b\n"}.items():
        (input_dir / name).write_text(text)
        time.sleep(1)
        counts_df = count_folder_windows(
            spark,
            str(input_dir),
            None,
            str(tmp_path / "counts"),
            "1 second",
            "0 seconds",
        )
    assert_rows_equal(counts_df.select("n_lines"), [(3,)])


def test_reads_late_arriving_text_file_with_old_mtime(spark, tmp_path):
    input_dir = tmp_path / "watched"
    job = SavedLines(spark, str(tmp_path / "lines"))
    input_dir.mkdir()
    for months, name in enumerate(["new", "old"]):
        (input_dir / name).write_text(name)
        backdate(input_dir / name, months)
        job.drain(read_text_stream(spark, str(input_dir)))
    assert_rows_equal(job.result(), [("new",), ("old",)])
