"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Mapping, Sequence
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tabloom import plans, streaming
from tabloom.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print or write its result, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job_name, master, output_dir, show_rows = (
        options.pop(key) for key in ("job", "master", "output", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tabloom").setLevel(logging.INFO)
    try:
        result = all_jobs()[job_name](
            SparkSession.getActiveSession() or build_session(master), **options
        )
    except (ValueError, LookupError, FileNotFoundError) as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(show_rows, truncate=40)
    if job_name == "init_processed_store":
        print(_format_copy_summary(result))
    return 0


def all_jobs() -> dict[str, plans.Job]:
    """Return all batch and streaming jobs, keyed by name."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return plans.JOBS


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs."""
    parser = argparse.ArgumentParser(
        prog="tabloom", description="Supervised learning on large tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(all_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[2:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"), **_argparse_kwargs(parameter)
            )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print otherwise"
        )
    return parser


def _argparse_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    """Return a parameter's ``add_argument`` kwargs. Sequences take multiple values and nested types take JSON."""
    param_type = parameter.annotation
    param_type = (
        get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
    )
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is bool:
        return {**kwargs, "action": argparse.BooleanOptionalAction}
    if Mapping in map(get_origin, (param_type, *get_args(param_type))):
        return {**kwargs, "type": json.loads, "metavar": "JSON"}
    return (
        {**kwargs, "type": get_args(param_type)[0], "nargs": "*"}
        if get_origin(param_type) is Sequence
        else {**kwargs, "type": param_type}
    )


def _format_copy_summary(report: DataFrame) -> str:
    succeeded, failed = report.selectExpr(
        "count_if(status != 'no_raw')", "count_if(status = 'no_raw')"
    ).first()
    return f"{succeeded} datasets succeeded, {failed} failed for want of raw data"
