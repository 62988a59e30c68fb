"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import get_type_hints

from pyspark.sql import DataFrame

import tallyhouse
from tallyhouse.jobs import JOBS
from tallyhouse.plans.seed.samples import SampleSizes
from tallyhouse.session import build_session
from tallyhouse.sources.targets import Source

EXIT_ROWS_FOUND = 3
"""Exit code returned when ``--expect-empty`` is set and the result is not empty."""


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run the job specified on the command line and return the exit code."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_options = {
        name: options.pop(name) for name in ("result", "show", "expect_empty")
    }

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(tallyhouse.__name__).setLevel(logging.INFO)
    return _output_result(job(build_session(), **options), **output_options)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=tallyhouse.__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_parameters(subparser, job)
        output = subparser.add_argument_group("result")
        output.add_argument(
            "--result", metavar="FOLDER", help="write it to a new Parquet folder"
        )
        output.add_argument(
            "--show", type=int, default=20, metavar="N", help="print N of its rows"
        )
        output.add_argument(
            "--expect-empty",
            action="store_true",
            help=f"exit with {EXIT_ROWS_FOUND} if it has any row",
        )
    return parser


def sample_sizes(text: str) -> SampleSizes:
    """Parse sample sizes in the form ``users=1000,posts=5000``."""
    pairs = (pair.split("=") for pair in text.split(","))
    return SampleSizes(**{name: int(count) for name, count in pairs})


def id_pair(text: str) -> tuple[int, int]:
    """Parse a pair of IDs in the form ``7:1042``."""
    first_id, second_id = text.split(":")
    return int(first_id), int(second_id)


# Maps each job parameter type to its ``add_argument`` keyword arguments.
_OPTION_TYPES = {
    Source: {
        "nargs": "+",
        "metavar": "FOLDER",
        "help": "the tables to read, newest folder first",
    },
    str
    | None: {
        "metavar": "FOLDER",
        "help": "default: a new folder under spark.checkpoint.dir",
    },
    Sequence[int]
    | None: {"nargs": "+", "type": int, "metavar": "ID", "help": "optional"},
    Sequence[str] | None: {"nargs": "+", "metavar": "TEXT", "help": "optional"},
    Sequence[str]: {"nargs": "+", "metavar": "TEXT"},
    Sequence[tuple[int, int]]
    | None: {"nargs": "+", "type": id_pair, "metavar": "ID:ID"},
    SampleSizes
    | None: {"type": sample_sizes, "help": "for example users=1000,posts=5000"},
    Path | None: {"type": Path, "metavar": "FILE", "help": "optional"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    bool: {"action": "store_true"},
    float: {"type": float},
    int: {"type": int},
    str: {},
}


def _add_parameters(parser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=parameter.default is parameter.empty,
            default=parameter.default,
            **{
                "help": "default: %(default)s",
                **_OPTION_TYPES[type_hints[parameter.name]],
            },
        )


def _output_result(
    df: DataFrame, result: str | None, show: int, expect_empty: bool
) -> int:
    if result:
        df.write.parquet(result)
        df = df.sparkSession.read.parquet(result)
    if show:
        df.show(show, truncate=60)
    return EXIT_ROWS_FOUND if expect_empty and not df.isEmpty() else 0
