"""Coupon redemption reports and prediction on Spark.

An input path that ends in .parquet is read as Parquet, and any other as CSV with a header.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from couponworks import commands
from couponworks.plans.full_run import JobFailed
from couponworks.plans.merging import FileHasGrown
from couponworks.queries.catalog import get_all_queries

logger = logging.getLogger("couponworks")

# Master, memory and shuffle partition settings come from ``spark-submit`` and the cluster config.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These errors are logged without a traceback, and the command exits with status 1.
_EXPECTED_ERRORS = (
    JobFailed,
    FileHasGrown,
    AnalysisException,
    FileExistsError,
    FileNotFoundError,
)

# Maps each command to its arguments. Bracketed arguments are optional.
_USAGE = {
    commands.run_all: "--online-log --offline-train --offline-test --out [--multi-line] [--parts]",
    commands.online_reports: "--online-log --out [--multi-line]",
    commands.period_and_ranking_reports: (
        "--offline-train --merchant-table --out [--multi-line] [--no-header]"
    ),
    commands.coupon_usage: "--online-log --out [--multi-line]",
    commands.merchant_consumption: "--online-log --out [--multi-line]",
    commands.period_distribution: "--offline-train --out [--multi-line]",
    commands.top_merchants: "--merchant-table --out [--multi-line] [--no-header]",
    commands.top_merchants_from_log: "--online-log --out [--multi-line]",
    commands.features: "--offline-log --out [--multi-line] [--calendar]",
    commands.predict: "--offline-train --offline-test --out [--multi-line] [--calendar] [--parts]",
    commands.predict_from_history: "--offline-train --offline-test --out [--multi-line]",
    commands.tune: "--offline-train --model [--multi-line] [--calendar]",
    commands.score: "--offline-test --out [--model] [--multi-line] [--parts]",
    commands.load: "--offline-train --table --quarantine [--multi-line]",
    commands.merge_merchants: (
        "--table --online-log --delivery [--merchant-table] [--multi-line] [--no-header]"
    ),
    commands.merge_coupons: "--table --feed [--online-log] [--multi-line]",
    commands.stream: "job --source --out [--every] [--model]",
    commands.unpack: "--feed --out",
    commands.describe: "--csv [--multi-line]",
    commands.show: "--table [--out]",
    commands.sql: "statement --data [--out]",
    commands.query: "name --data [--out]",
}


def _path_argument(help_text: str) -> dict:
    return {"metavar": "PATH", "help": help_text}


def _flag_argument(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


_ARGUMENTS = {
    "--online-log": _path_argument("the online log"),
    "--offline-log": _path_argument("an in-shop log"),
    "--offline-train": _path_argument("the in-shop log with purchase dates"),
    "--offline-test": _path_argument("the in-shop coupons whose outcome is unknown"),
    "--merchant-table": _path_argument(
        "a merchant table: an id and three counts per row"
    ),
    "--feed": _path_argument("delivered lines of the online log"),
    "--csv": _path_argument("a CSV file with a header, or a folder of them"),
    "--source": _path_argument("the folder in which files arrive"),
    "--data": _path_argument("a folder with tables named NAME.parquet or NAME.csv"),
    "--table": _path_argument("the folder of the stored table"),
    "--quarantine": _path_argument("the folder for rejected rows"),
    "--model": _path_argument(
        "the JSON file of a model; for scoring also the folder of update-model"
    ),
    "--out": _path_argument("the output folder"),
    "--multi-line": _flag_argument(
        "quoted CSV fields may hold line breaks; files can then not be split"
    ),
    "--no-header": _flag_argument(
        "the CSV merchant table has no header, as when this program saved it"
    ),
    "--calendar": _flag_argument(
        "derive the features and the label by the calendar rules"
    ),
    "--parts": _flag_argument(
        "write each export as many files in parallel instead of one"
    ),
    "--delivery": {
        "metavar": "NAME",
        "help": "a log is skipped if this name was merged before",
    },
    "--every": {
        "metavar": "TIME",
        "help": "keep running, with a batch every '1 minute', say",
    },
    "job": {"choices": list(commands.STREAMS)},
    "name": {
        "choices": list(get_all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "statement": {"help": "a Spark SQL statement"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog="couponworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, usage in _USAGE.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=command)
        for token in usage.split():
            argument = token.strip("[]")
            required = {"required": True} if token.startswith("--") else {}
            subparser.add_argument(argument, **_ARGUMENTS[argument], **required)
    return parser


def execute(spark: SparkSession, argv: Sequence[str]) -> DataFrame | None:
    """Run a command on the given session and return its result DataFrame, if any."""
    args = build_parser().parse_args(argv)
    return args.run(spark, args)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"couponworks {args.command}")
    spark = builder.config(map=SESSION_SETTINGS).getOrCreate()
    try:
        result_df = args.run(spark, args)
    except _EXPECTED_ERRORS as error:
        logger.error("%s", error)
        return 1
    if result_df is not None:
        result_df.show(truncate=80)
    return 0
