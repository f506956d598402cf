"""Command-line interface: ``python -m claimrisk JOB DATA_DIR [options]``.

Each job's options and help text are generated from its signature and docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any

from pyspark.sql import DataFrame

from claimrisk.operators.risk import ProviderSearch
from claimrisk.plans.catalog import discover_jobs
from claimrisk.runtime.sessions import build_session

JobRegistry = Mapping[str, Callable[..., DataFrame]]

_DESCRIPTION = "Billing-risk analytics for healthcare claims."
_ARG_PARSERS: dict[Any, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    ProviderSearch: lambda text: ProviderSearch(*text.split(":", 1)),
}


def build_parser(
    offered: JobRegistry | None = None, description: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``offered``, which defaults to all claims jobs."""
    parser = argparse.ArgumentParser("claimrisk", description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to show (default: 20)"
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter, type_hints[parameter.name])
    return parser


def main(
    argv: Sequence[str] | None = None,
    offered: JobRegistry | None = None,
    description: str = _DESCRIPTION,
) -> None:
    """Run one job and show its result or write it to Parquet."""
    offered = offered or discover_jobs()
    options = vars(build_parser(offered, description).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("result")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("claimrisk").setLevel(logging.INFO)
    result_df = offered[job_name](build_session(f"claimrisk {job_name}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=40)


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, arg_type: Any
) -> None:
    """Add a CLI option for a job parameter if its type can be parsed from the command line."""
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(typing.get_args(arg_type)) - {NoneType}
    is_sequence = typing.get_origin(arg_type) is Sequence
    if is_sequence:
        (arg_type,) = typing.get_args(arg_type)
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if arg_type is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif arg_type in _ARG_PARSERS:
        parser.add_argument(
            flag,
            type=_ARG_PARSERS[arg_type],
            nargs="+" if is_sequence else None,
            **kwargs,
        )
