"""Command-line interface for running a job by name and previewing its result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from wearwatch.columns import MACHINE_KEY
from wearwatch.plans import (
    backtests,
    baselines,
    classifiers,
    corrections,
    daily,
    evaluation,
    failures,
    features,
    fitting,
    monitoring,
    quality,
    sampling,
    scoring,
    signals,
    sketches,
    tasks,
    training,
    tuning,
    workbooks,
)
from wearwatch.session import get_or_create_session
from wearwatch.streaming import landing, model_update, series, watches
from wearwatch.streaming.feeds import Pace

_JOB_MODULES = (
    tasks,
    workbooks,
    quality,
    corrections,
    features,
    baselines,
    sketches,
    failures,
    signals,
    sampling,
    fitting,
    tuning,
    backtests,
    training,
    scoring,
    daily,
    evaluation,
    classifiers,
    monitoring,
    landing,
    series,
    watches,
    model_update,
)

# Job option parsers, keyed by type annotation. Options of other types are not exposed in the CLI.
_OPTION_PARSERS = {
    int: int,
    int | None: int,
    float: float,
    str | None: str,
    date: date.fromisoformat,
    Pace: Pace,
}


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions that require exactly ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_parameters(function, required=True).keys() == {"spark", "data_dir"}
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per task and job, using docstrings as help text."""
    parser = argparse.ArgumentParser(prog="wearwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")

    def add_command(name: str, function: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(function).replace("``", "")
        summary = description.partition("\n")[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--result", metavar="PATH", help="a new folder to write the result to"
        )
        for option, parameter in _get_parameters(function, required=False).items():
            if option_parser := _OPTION_PARSERS.get(parameter.annotation):
                flag = "--" + option.replace("_", "-")
                command.add_argument(
                    flag, type=option_parser, default=parameter.default
                )
        return command

    for name, function in tasks.TASKS.items():
        command = add_command(name, function)
        command.add_argument(
            "log", help="a .parquet log, or a workbook or folder of them"
        )
        command.add_argument("out_dir", help="where models and predictions are kept")
        command.add_argument(
            "--series",
            nargs="*",
            help="the columns that tell a log's series apart; by default any equipment_id",
        )
    for name, function in discover_jobs().items():
        add_command(name, function).add_argument(
            "data_dir", help="the folder of input tables"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected task or job."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("name")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wearwatch").setLevel(logging.INFO)
    spark = get_or_create_session()

    if name not in tasks.TASKS:
        result_df = discover_jobs()[name](spark, **options)
    elif (source_path := options.pop("log").rstrip("/")).endswith(".parquet"):
        log_df = spark.read.parquet(source_path)
        if options["series"] is None:
            options["series"] = [
                column for column in MACHINE_KEY if column in log_df.columns
            ]
        result_df = tasks.task(name)(log_df, **options)
    else:
        log_df = workbooks.workbook_scan(spark, source_path, options["out_dir"])
        result_df = tasks.task(name)(log_df, **options | {"series": tasks.WORKBOOK_KEY})
    if result_path:
        result_df.write.parquet(result_path)
        result_df = spark.read.parquet(result_path)
    result_df.show(truncate=40)


def _get_parameters(function: Callable, required: bool) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(function).parameters
    return {
        name: p for name, p in parameters.items() if (p.default is p.empty) == required
    }
