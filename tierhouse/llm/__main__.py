"""Run one job on a corpus directory and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tierhouse.llm.jobs import JOBS
from tierhouse.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m tierhouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument(
            "corpus", help="the folder with the corpus's Parquet tables"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(options.job.__name__), options.corpus).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
