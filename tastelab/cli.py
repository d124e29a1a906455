"""Command-line interface. Each public job in ``tastelab.plans`` is a subcommand, with its parameters as arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tastelab.plans import (
    collection,
    discovery,
    evaluation,
    listening,
    maintenance,
    preparation,
    profiling,
    recommendation,
    stages,
    streams,
    training,
)
from tastelab.session import create_session
from tastelab.sources.storage import scratch_scope

_PLAN_MODULES = (
    collection,
    stages,
    maintenance,
    listening,
    profiling,
    preparation,
    training,
    evaluation,
    recommendation,
    discovery,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _PLAN_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs by name: public functions defined in ``modules`` that take a ``spark`` parameter."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in inspect.signature(member).parameters
    }


def build_parser(
    modules: Sequence[ModuleType] = _PLAN_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tastelab", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif isinstance(parameter.default, bool):
                subparser.add_argument(
                    option,
                    action=argparse.BooleanOptionalAction,
                    default=parameter.default,
                )
            else:
                subparser.add_argument(
                    option,
                    type=str if parameter.default is None else type(parameter.default),
                    default=parameter.default,
                    help="default: %(default)r",
                )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet table"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print if not saved",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _PLAN_MODULES
) -> None:
    """Run one job, then save its result or print the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tastelab").setLevel(logging.INFO)
    job_name, save_path, show_rows = (
        options.pop(option) for option in ("job", "save", "show")
    )
    spark = create_session(f"tastelab {job_name}")
    with scratch_scope(spark):
        result = discover_jobs(modules)[job_name](spark, **options)
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(show_rows, truncate=40)
