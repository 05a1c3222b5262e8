"""Run any job from the command line: ``python -m panelcast JOB INPUT [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from panelcast.plans import (
    accuracy,
    boosted,
    comparison,
    exploration,
    features,
    forecasts,
    intake,
    patterns,
    preparation,
    refresh,
)
from panelcast.session import build_session
from panelcast.streaming import csv_ingest, feed

JOB_MODULES = (
    comparison,
    intake,
    preparation,
    exploration,
    features,
    forecasts,
    accuracy,
    boosted,
    patterns,
    refresh,
    feed,
    csv_ingest,
)

INPUT_HELP = {
    "data_dir": "folder of the source tables",
    "csv_folder": "folder of raw CSV files",
    "csv_path": "CSV file, or folder of files with one header",
    "sales_csv": "CSV table of sales",
    "stores_csv": "CSV table of stores",
    "covariates_csv": "CSV table of store weeks",
}

# Job parameters that can be set from the command line.
OPTIONS = {
    "output_dir": {
        "help": "folder for the job's tables (default: a new one in the shared folder)"
    },
    "holdout": {
        "type": int,
        "help": "number of latest dates to validate on (default: 12)",
    },
    "every": {
        "help": "keep running and look for input this often, such as '5 minutes'"
    },
    "lags": {"type": int, "nargs": "+", "help": "how many rows back each lag looks"},
    "widths": {
        "type": int,
        "nargs": "+",
        "help": "how many rows each rolling frame covers",
    },
    "folds": {"type": int, "help": "number of successive cutoffs"},
    "changepoints": {
        "action": "store_true",
        "help": "enter the changepoint model as well",
    },
    "own_growth": {
        "action": "store_true",
        "help": "use growth that reveals the row's own sales",
    },
    "scope": {
        "choices": ("series", "panel"),
        "help": "how far rolling frames may reach",
    },
    "date_format": {"help": "how the files write dates, such as dd/MM/yyyy"},
    "null_token": {"help": "how the files write a missing value"},
}

# Boosting settings that can be overridden for any job that trains trees.
BOOSTING_OPTIONS = {
    "max_rounds": {"type": int, "help": "most trees to grow"},
    "learning_rate": {"type": float, "help": "weight of each tree"},
    "patience": {
        "type": int,
        "help": "rounds without a lower error that end the training",
    },
    "tasks": {
        "type": int,
        "help": "partitions to train on (default: by rows and cores)",
    },
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules that take an input path, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and not INPUT_HELP.keys().isdisjoint(inspect.signature(function).parameters)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Run a panelcast job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters:
            if parameter in INPUT_HELP:
                subparser.add_argument(parameter, help=INPUT_HELP[parameter])
            elif parameter in OPTIONS:
                _add_options(subparser, {parameter: OPTIONS[parameter]})
            elif parameter == "settings":
                _add_options(subparser, BOOSTING_OPTIONS)
        subparser.add_argument(
            "--save", help="new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, options: dict[str, dict]) -> None:
    for name, kwargs in options.items():
        parser.add_argument(
            "--" + name.replace("_", "-"), default=argparse.SUPPRESS, **kwargs
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    if overrides := {
        name: options.pop(name) for name in BOOSTING_OPTIONS if name in options
    }:
        default_settings = inspect.signature(job).parameters["settings"].default
        options["settings"] = replace(default_settings, **overrides)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    spark = build_session()
    result = job(spark, **options)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    result.show(num_rows, truncate=False)
