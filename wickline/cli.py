"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from wickline import plans, streaming
from wickline.reporting import LOG
from wickline.session import build_session
from wickline.streaming.runner import Schedule

Job = Callable[..., DataFrame]


def get_market_jobs() -> dict[str, Job]:
    """Return the batch and streaming market jobs, keyed by name."""
    return discover_jobs(
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Find functions with the signature ``(spark, data_dir, ...) -> DataFrame`` in the modules."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def _get_argparse_options(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to ``add_argument`` options. Unions use their last non-None type."""
    if isinstance(annotation, UnionType):
        annotation = [
            member for member in get_args(annotation) if member is not NoneType
        ][-1]
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Sequence:
        return {**_get_argparse_options(get_args(annotation)[0]), "nargs": "+"}
    if get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }


def _add_schedule_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval-seconds", type=float, default=Schedule.interval_seconds
    )
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument("--rows-per-batch", type=int)
    duration_group = parser.add_mutually_exclusive_group()
    duration_group.add_argument(
        "--run-seconds", type=float, default=Schedule.run_seconds
    )
    duration_group.add_argument(
        "--until-caught-up", action="store_const", const=None, dest="run_seconds"
    )


def _build_parser(available: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wickline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(available.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as new Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.annotation is Schedule:
                _add_schedule_arguments(subparser)
            elif parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, **_get_argparse_options(parameter.annotation)
                )
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    help="default: %(default)s",
                    **_get_argparse_options(parameter.annotation),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Job] | None = None
) -> None:
    """Run one job, log its reports, and save its result or show the first rows."""
    options = vars(_build_parser(available or get_market_jobs()).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    if "run_seconds" in options:
        schedule_options = {
            name: options.pop(name) for name in inspect.signature(Schedule).parameters
        }
        options["schedule"] = Schedule(**schedule_options)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    LOG.setLevel(logging.INFO)
    result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)
