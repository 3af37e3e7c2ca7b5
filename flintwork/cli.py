"""Run the ready-made jobs from a shell."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from functools import partial
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flintwork.operators.conversion.hosted_model import HostedModel
from flintwork.operators.ml.libsvm_classifier import score_files, train_from_files
from flintwork.operators.ml.logistic import Training
from flintwork.plans import (
    classification,
    clustering,
    conversion,
    csv_exports,
    features,
    live_model,
    relational,
    run_logs,
    social_graph,
    streams,
    user_code,
)
from flintwork.session import build_session
from flintwork.sources.chat_endpoint import ChatEndpoint
from flintwork.sources.parquet import create_parquet, overwrite_parquet
from flintwork.storage import resolve_output_path
from flintwork.streaming.job import TableJob
from flintwork.streaming.lines import SavedLines
from flintwork.streaming.sources import (
    read_text_stream,
    socket_lines,
    with_arrival_time,
)
from flintwork.streaming.windows import WindowCounts
from flintwork.streaming.word_counts import (
    FrequentWords,
    PerBatchWordCounts,
    RunningWordCounts,
    SlidingWordCounts,
    UpsertedWordCounts,
)

JOB_MODULES = (
    relational,
    csv_exports,
    user_code,
    streams,
    social_graph,
    features,
    clustering,
    classification,
    conversion,
    run_logs,
)

LIVE_JOBS = {
    "lines": SavedLines,
    "batch-counts": PerBatchWordCounts,
    "running-counts": RunningWordCounts,
    "upserted-counts": UpsertedWordCounts,
    "sliding-counts": SlidingWordCounts,
    "window-counts": partial(WindowCounts, time="arrived_at"),
    "frequent-words": FrequentWords,
}


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print("\n\n".join(map(_describe, JOB_MODULES)))
    else:
        options.action(build_session(options.master), options)


def _describe(module: ModuleType) -> str:
    lines = [_get_doc_summary(module)]
    for name, job in discover_jobs(module).items():
        parameters = ", ".join(list(inspect.signature(job).parameters)[2:])
        lines += [f"  {name}({parameters})", f"      {_get_doc_summary(job)}"]
    return "\n".join(lines)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    result = JOBS[options.job](spark, options.tables, **dict(options.set))
    if options.save:
        result = create_parquet(result, options.save)
    result.show(options.show)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.socket:
        host, _, port = options.socket.rpartition(":")
        lines = socket_lines(spark, host, int(port))
    else:
        lines = with_arrival_time(read_text_stream(spark, options.folder))
    job = LIVE_JOBS[options.job](
        spark, resolve_output_path(spark, options.output, "stream"), **dict(options.set)
    )
    prints_batches = isinstance(job, TableJob)
    if prints_batches:
        job.preview_rows = options.show
    job.run(lines, None if options.once else options.interval, options.seconds)
    if not prints_batches:
        job.result().show(options.show)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    train_from_files(
        spark, options.path, options.model, options.penalties, options.iterations
    ).show()


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    create_parquet(score_files(spark, options.path, options.model), options.save).show()


def _convert(spark: SparkSession, options: argparse.Namespace) -> None:
    endpoint = ChatEndpoint(options.url, options.model, options.key_variable)
    model = HostedModel(endpoint, options.model, tasks=options.tasks)
    code = live_model.model_conversion(
        spark, options.tables, model, f"{options.output}/answers"
    )
    overwrite_parquet(code, f"{options.output}/code").show()


def _get_doc_summary(obj: Any) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _parameter(assignment: str) -> tuple[str, Any]:
    name, _, raw_value = assignment.partition("=")
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flintwork", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe every job and its parameters")

    run = commands.add_parser("run", help="run one job over a folder of tables")
    run.set_defaults(action=_run)
    run.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name that the list command shows"
    )
    run.add_argument(
        "--tables",
        required=True,
        help="the folder that holds NAME.parquet for each table",
    )
    run.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="as JSON or plain text",
    )
    run.add_argument("--save", help="a new folder to save the result in")
    run.add_argument("--show", type=int, default=20, help="rows to print")

    stream = commands.add_parser("stream", help="run a job on live lines of text")
    stream.set_defaults(action=_stream)
    stream.add_argument("job", choices=LIVE_JOBS)
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--folder", help="a folder to watch for text files")
    source.add_argument(
        "--socket", metavar="HOST:PORT", help="a server to read lines from"
    )
    stream.add_argument(
        "--output", help="where to keep results and checkpoint; give it again to resume"
    )
    stream.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job",
    )
    stream.add_argument(
        "--interval", default="1 second", help="the time between batches"
    )
    stream.add_argument("--seconds", type=int, help="stop after this long")
    stream.add_argument(
        "--once", action="store_true", help="stop after the lines that are there now"
    )
    stream.add_argument("--show", type=int, default=10, help="rows to print per batch")

    train = commands.add_parser(
        "train", help="cross-validate, train and save a classifier of LIBSVM text"
    )
    train.set_defaults(action=_train)
    train.add_argument("path", help="a LIBSVM file or folder")
    train.add_argument(
        "--model", required=True, help="the folder to save the classifier in"
    )
    train.add_argument(
        "--penalties",
        type=float,
        nargs="+",
        default=[Training.penalty],
        help="those to compare",
    )
    train.add_argument(
        "--iterations",
        type=int,
        default=Training.iterations,
        help="the most rounds of one fit",
    )

    score = commands.add_parser(
        "score", help="score LIBSVM text with a saved classifier"
    )
    score.set_defaults(action=_score)
    score.add_argument("path", help="a LIBSVM file or folder")
    score.add_argument(
        "--model", required=True, help="the folder that the train command saved to"
    )
    score.add_argument(
        "--save", required=True, help="a new folder to save the scores in"
    )

    convert = commands.add_parser(
        "convert", help="turn every request into code with a hosted model"
    )
    convert.set_defaults(action=_convert)
    convert.add_argument(
        "--tables",
        required=True,
        help="the folder that holds requests and snippet_files",
    )
    convert.add_argument("--url", required=True, help="a chat-completions endpoint")
    convert.add_argument(
        "--model", required=True, help="the model's name at that endpoint"
    )
    convert.add_argument(
        "--key-variable", help="the executors' environment variable that holds the key"
    )
    convert.add_argument(
        "--tasks", type=int, help="how many tasks may call the endpoint at once"
    )
    convert.add_argument(
        "--output", required=True, help="where to keep answers and code"
    )
    return parser
