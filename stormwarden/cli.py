"""Command-line interface for running a single job, directly or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from stormwarden.config import Settings
from stormwarden.plans.catalog import JOBS
from stormwarden.sources.storage import OutputTables


def _settings(path: str) -> Settings:
    try:
        return Settings.from_toml(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_month(text: str) -> date:
    try:
        return date.fromisoformat(f"{text}-01")
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a month such as 2024-11"
        ) from error


# Command-line option definitions for the keyword arguments that a job may accept.
_OPTIONS = {
    "settings": {
        "type": _settings,
        "metavar": "FILE",
        "help": "TOML file with the settings to change",
    },
    "period": {
        "type": _parse_month,
        "metavar": "YYYY-MM",
        "help": "the month to score",
    },
    "first_month": {
        "type": _parse_month,
        "metavar": "YYYY-MM",
        "help": "the first month to score",
    },
    "since": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "the first publication day that is new",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stormwarden", description="Early-warning analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, metavar="DIR", help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="DIR",
            help="folder for the result and the reports",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows of the result to print",
        )
        for option in sorted(
            _OPTIONS.keys() & inspect.signature(job).parameters.keys()
        ):
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **_OPTIONS[option],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job and publish its result to the output directory under the job's name."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stormwarden").setLevel(logging.INFO)

    job = JOBS[args.job]
    job_kwargs = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = args.output
    spark = SparkSession.builder.appName(f"stormwarden {args.job}").getOrCreate()
    result_df = OutputTables(spark, args.output).publish(
        args.job, job(spark, args.data, **job_kwargs)
    )
    if args.show:
        (result_df.orderBy("rank") if "rank" in result_df.columns else result_df).show(
            args.show, truncate=40
        )
