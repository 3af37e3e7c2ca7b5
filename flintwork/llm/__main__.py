"""Run a corpus job from a shell."""

import argparse
import inspect
from collections.abc import Sequence

from flintwork.cli import discover_jobs
from flintwork.llm import jobs
from flintwork.session import build_session
from flintwork.sources.parquet import create_parquet


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m flintwork.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(jobs).items():
        command = commands.add_parser(name, help=inspect.getdoc(job).replace("``", ""))
        command.set_defaults(job=job)
        command.add_argument(
            "--tables",
            required=True,
            help="the folder that holds NAME.parquet for each table",
        )
        command.add_argument("--save", help="a new folder to save the result in")
    options = parser.parse_args(argv)
    result = options.job(build_session(), options.tables)
    (create_parquet(result, options.save) if options.save else result).show()


if __name__ == "__main__":
    main()
