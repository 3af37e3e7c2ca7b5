import time

import pytest

from flintwork import cli
from flintwork.streaming.windows import WindowCounts
from flintwork.streaming.word_counts import UpsertedWordCounts
from tests.support import assert_rows_equal


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_every_job_is_listed_with_a_description(capsys):
    cli.main(["list"])
    listing = capsys.readouterr().out
    assert all(f"  {name}(" in listing for name in cli.JOBS)
    assert "graph_pagerank(reset, iterations)\n      Rank every person" in listing


def test_job_accepts_parameters_and_saves_result(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "preview")
    cli.main(
        [
            "run",
            "people_preview",
            "--tables",
            awkward_dir,
            "--set",
            "count=2",
            "--save",
            output_dir,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output_dir).select("place", "id"), [(0, "e"), (1, "d")]
    )


@pytest.mark.parametrize(
    "job", [name for name in cli.LIVE_JOBS if name != "window-counts"]
)
def test_streaming_jobs_print_micro_batches(tmp_path, capsys, job):
    (tmp_path / "lines.txt").write_text("kettle kettle\n")
    cli.main(["stream", job, "--folder", str(tmp_path), "--once"])
    assert "kettle" in capsys.readouterr().out


def test_streaming_job_resumes_from_output_directory(spark, tmp_path):
    input_dir = tmp_path / "watched"
    output_dir = str(tmp_path / "counts")
    input_dir.mkdir()
    for name in ("first", "second"):
        (input_dir / name).write_text(f"{name} line\n")
        cli.main(
            [
                "stream",
                "upserted-counts",
                "--folder",
                str(input_dir),
                "--output",
                output_dir,
                "--once",
            ]
        )
    assert_rows_equal(
        UpsertedWordCounts(spark, output_dir).result(),
        [("first", 1), ("second", 1), ("line", 2)],
    )


def test_streaming_job_counts_lines_per_arrival_time_window(spark, tmp_path):
    input_dir = tmp_path / "watched"
    output_dir = str(tmp_path / "windows")
    input_dir.mkdir()
    window_args = ["--set", "window=1 second", "--set", "lateness=0 seconds"]
    for name, text in {"closed": "a\nb\n", "open": "c\n"}.items():
        (input_dir / name).write_text(text)
        time.sleep(1)
        cli.main(
            [
                "stream",
                "window-counts",
                "--folder",
                str(input_dir),
                "--output",
                output_dir,
                "--once",
                *window_args,
            ]
        )
    assert_rows_equal(
        WindowCounts(spark, output_dir).result().select("n_lines"), [(2,)]
    )


def test_trains_classifier_and_scores_with_saved_model(spark, tmp_path):
    input_path, model_path, scores_path = (
        str(tmp_path / name) for name in ("lines.txt", "model", "scores")
    )
    (tmp_path / "lines.txt").write_text("0 1:-1\n1 1:1\n")
    cli.main(["train", input_path, "--model", model_path, "--penalties", "0.1", "1"])
    cli.main(["score", input_path, "--model", model_path, "--save", scores_path])
    assert_rows_equal(
        spark.read.parquet(scores_path).select("text", "prediction"),
        [("0 1:-1", 0), ("1 1:1", 1)],
    )


def test_conversion_saves_code(spark, awkward_dir, tmp_path, monkeypatch):
    # Stub the LLM endpoint to return the same response for every prompt.
    monkeypatch.setattr(
        cli, "ChatEndpoint", lambda *_: lambda prompt: "<code>pass</code>"
    )
    cli.main(
        [
            "convert",
            "--tables",
            awkward_dir,
            "--url",
            "unused",
            "--model",
            "any",
            "--output",
            str(tmp_path),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "code")).select("code", "error").distinct(),
        [("pass", None)],
    )
