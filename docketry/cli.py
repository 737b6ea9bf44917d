"""Command-line interface with one subcommand per job, exposing the job's parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from functools import partial
from pathlib import Path

from docketry import jobs
from docketry.rules import from_settings
from docketry.session import build_session
from docketry.sources.sinks import write_and_read_back

# Option parsers by type annotation. Rules are loaded from a file, and periods can only be set through the Python API.
_ARG_PARSERS = {
    str | None: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

# Help text for common options. Job-specific options are documented in the job's description.
_OPTION_HELP = {
    "output": "where the job keeps its tables; without it they last only for the run",
    "staging": "where to keep the staged sets and their rejected rows",
    "as_of": "the time that the run stands for",
    "since": "a day in the first period to cover",
    "revision": "a higher number rebuilds periods that are already stored",
    "late_days": "for how long after its end a period is built again",
    "batches": "into how many batches to cut what has arrived",
}


def _read_rules(kind: type, file: str):
    try:
        return from_settings(kind, json.loads(Path(file).read_text(encoding="utf-8")))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    help_text = _OPTION_HELP.get(parameter.name, "see above")
    if parameter.name == "as_of":
        subparser.add_argument(
            flag,
            type=_ARG_PARSERS[datetime],
            default=datetime.now(),
            help=f"{help_text} (default: now)",
        )
    elif is_dataclass(param_type):
        help_text = f"a JSON file with the fields of {param_type.__name__} that differ from the usual"
        subparser.add_argument(
            flag,
            type=partial(_read_rules, param_type),
            default=parameter.default,
            help=help_text,
        )
    elif parameter.default is parameter.empty:
        subparser.add_argument(flag, type=param_type, required=True, help=help_text)
    elif param_type in _ARG_PARSERS:
        help_text += " (default: %(default)s)"
        subparser.add_argument(
            flag,
            type=_ARG_PARSERS[param_type],
            default=parameter.default,
            help=help_text,
        )


def _add_job_subcommand(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job).replace("``", "")
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.add_argument(
        "sources", help="a folder of <name>.parquet extracts, or table:<database>"
    )
    subparser.add_argument(
        "--result",
        help="a new folder or table:<name> for the returned rows; else some are shown",
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            _add_option(subparser, parameter)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="docketry", description="Run a reporting job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name in jobs.__all__:
        _add_job_subcommand(subparsers, name, getattr(jobs, name))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    job = getattr(jobs, options.pop("job"))
    destination = options.pop("result")
    result_df = job(build_session(), **options)
    if destination:
        write_and_read_back(result_df, destination)
    else:
        result_df.show(truncate=40)
