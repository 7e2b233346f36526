"""Command-line interface: ``python -m closecast JOB --input FOLDER [--store FOLDER] ...``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from closecast.catalog import jobs
from closecast.operators.ridge import RidgeSettings
from closecast.operators.selection import Boosting
from closecast.runtime import build_session
from closecast.settings import Settings


def _basket_and_version(text: str) -> tuple[int, int]:
    basket, version = text.split(":")
    return int(basket), int(version)


# Job-specific options, keyed by the name of the job parameter.
_JOB_OPTIONS = {
    "dataset_run_id": {
        "help": "the stored dataset to work on, such as 20250313_020000"
    },
    "requested_by": {
        "help": "retrain only the baskets that the weekday or monitoring run with this id asked for"
    },
    "params": {
        "type": RidgeSettings.from_json,
        "help": "ridge settings for all baskets, as JSON",
    },
    "export_json": {
        "action": "store_true",
        "help": "also write the best settings as JSON files",
    },
    "model_type": {"help": "the kind of model to fit"},
    "grid": {
        "type": json.loads,
        "help": 'the settings to try, such as {"linear": {"regParam": [0.1, 1]}}',
    },
    "boosting": {
        "type": Boosting.from_json,
        "help": 'boosting settings, such as {"n_rounds": 80, "max_depth": 3}',
    },
    "versions": {
        "nargs": "+",
        "type": _basket_and_version,
        "metavar": "BASKET:VERSION",
        "help": "the models to use",
    },
    "intervals": {
        "nargs": "+",
        "type": int,
        "metavar": "MINUTES",
        "help": "the lengths of the bars",
    },
    "tickers": {"nargs": "+", "help": "look up these tickers only"},
    "since": {"type": date.fromisoformat, "help": "the first day to include"},
    "days": {"type": int, "help": "how many days to look back"},
    "n_bars": {"type": int, "help": "how many bars to return per ticker"},
    "horizon": {"type": int, "help": "how many steps each sequence is labelled with"},
    "min_pairs": {
        "type": int,
        "help": "pairs of closes needed before the first forecast",
    },
    "max_files_per_batch": {
        "type": int,
        "help": "the most files that one micro-batch takes",
    },
    "recent_bars": {
        "type": int,
        "help": "how many bars back a correction can be applied from the state alone",
    },
    "dump_dir": {"required": True, "help": "a new folder for the dump"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closecast", description="Next-close forecasting for baskets of tickers."
    )
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs().items():
        parameters = inspect.signature(job).parameters
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--input",
            dest="input_dir",
            required=True,
            help="the folder of <table>.parquet inputs",
        )
        command.add_argument(
            "--output",
            help="a new folder for the result as Parquet; otherwise a few rows are shown",
        )
        if "store_dir" in parameters:
            is_required = parameters["store_dir"].default is not None
            help_text = (
                "the store's folder"
                if is_required
                else "the store's folder; without it nothing is kept"
            )
            command.add_argument(
                "--store", dest="store_dir", required=is_required, help=help_text
            )
        if "settings" in parameters:
            command.add_argument(
                "--settings", dest="settings_file", help="a TOML file of settings"
            )
            command.add_argument(
                "--today",
                type=date.fromisoformat,
                help="the business date; by default today in UTC",
            )
            command.add_argument(
                "--start-time",
                type=time.fromisoformat,
                help="names the run together with the date",
            )
        for option in _JOB_OPTIONS:
            if option in parameters:
                flag = "--" + option.replace("_", "-")
                command.add_argument(
                    flag, default=parameters[option].default, **_JOB_OPTIONS[option]
                )
    return parser


def _resolve_settings(args: argparse.Namespace) -> Settings:
    today = datetime.now(UTC).date()
    settings = (
        Settings.from_toml(args.settings_file, today=today)
        if args.settings_file
        else Settings(today)
    )
    overrides = {"today": args.today, "start_time": args.start_time}
    return replace(
        settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    parameters = inspect.signature(args.job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "settings" in parameters:
        job_kwargs["settings"] = _resolve_settings(args)
    return args.job(spark, **job_kwargs)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("closecast").setLevel(logging.INFO)
    result_df = _run_job(spark or build_session(f"closecast {args.job.__name__}"), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
