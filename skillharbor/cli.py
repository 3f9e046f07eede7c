"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from skillharbor.plans import (
    advice,
    audits,
    collection,
    databases,
    end_to_end,
    exploration,
    extraction,
    market,
    marts,
    modelling,
    reports,
    streams,
)
from skillharbor.session import build_session

JOB_MODULES = (
    extraction,
    collection,
    databases,
    audits,
    marts,
    market,
    exploration,
    reports,
    modelling,
    advice,
    streams,
    end_to_end,
)
PASSWORD_ENV_VAR = "SKILLHARBOR_DB_PASSWORD"

_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[str]": {"nargs": "*"},
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in inspect.signature(function).parameters
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "password":
        # Arguments are visible to every user of the machine, so the password comes from the environment.
        parser.set_defaults(password=os.environ.get(PASSWORD_ENV_VAR))
        return
    type_kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation.removesuffix(" | None")]
    default_kwargs = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", **type_kwargs, **default_kwargs
    )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skillharbor", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the returned rows to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise, print this many of them"
        )
        subparser.add_argument(
            "--master", help="a Spark master, if spark-submit does not give one"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job, output_path, num_rows, master = (
        options.pop(name) for name in ("job", "output", "show", "master")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("skillharbor").setLevel(logging.INFO)
    result = discover_jobs(modules)[job](build_session(master), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)
