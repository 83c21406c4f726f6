"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import re
import typing
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from quayfacts.catalog import JOBS, Job
from quayfacts.files import Location
from quayfacts.session import session_builder
from quayfacts.sinks import write_table
from quayfacts.sources import SchemaError

# Required on the CLI: jobs never read the clock, so these default to a fixed date that scheduled runs must not use.
_RUN_DATE_PARAMS = ("as_of", "snapshot_as_of", "cutoff")

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``15m``, ``1.5h`` or ``7d``."""
    match = re.fullmatch(r"(\d+(?:\.\d+)?)([smhd])", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration such as 90s, 15m, 2h or 7d"
        )
    return timedelta(**{_UNITS[match[2]]: float(match[1])})


def parse_spark_conf(text: str) -> tuple[str, str]:
    """Parse a Spark config entry of the form ``name=value``."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    return name, value


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="quayfacts", description="Run one job on exported tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the requested job and show the first rows of its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("quayfacts").setLevel(logging.INFO)
    name = options.pop("job")
    job = jobs[name]
    spark = (
        session_builder(f"quayfacts {name}")
        .config(map=dict(options.pop("conf")))
        .getOrCreate()
    )
    report_dir = None if _accepts_output_dir(job) else options.pop("output_dir")
    try:
        result = job(spark, **options)
    except (FileNotFoundError, SchemaError) as exc:
        raise SystemExit(f"quayfacts {name}: {exc}") from exc
    if report_dir:
        result = write_table(result, Location(spark, report_dir), "errorifexists")
    result.show(truncate=False)


def _accepts_output_dir(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("--source-dir", required=True, help="folder of exported tables")
    parser.add_argument(
        "--output-dir",
        required=_accepts_output_dir(job),
        help=(
            "folder to write to"
            if _accepts_output_dir(job)
            else "new folder to save the result in"
        ),
    )
    parser.add_argument(
        "--conf",
        type=parse_spark_conf,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        option = f"--{name.replace('_', '-')}"
        if name in _RUN_DATE_PARAMS:
            parser.add_argument(
                option, required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
            )
        elif name not in ("spark", "source_dir", "output_dir"):
            kwargs = _argparse_kwargs(parameter.annotation)
            parser.add_argument(
                option, default=parameter.default, help="default: %(default)s", **kwargs
            )


def _argparse_kwargs(annotation: type) -> dict:
    """Return the ``add_argument`` keyword arguments for a parameter's type annotation."""
    if annotation is bool:
        return {"action": "store_true"}
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "+", "type": typing.get_args(annotation)[0]}
    arg_type, *_ = typing.get_args(annotation) or (annotation,)
    return {
        "type": {date: date.fromisoformat, timedelta: parse_duration}.get(
            arg_type, arg_type
        )
    }
