"""Run the desk's actions, or any single job or report, from the command line."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quotelens.plans.daily_run import ACTIONS, DAILY_ACTIONS, run_actions
from quotelens.plans.desk import Desk
from quotelens.queries import QUERIES
from quotelens.session import build_session, temporary_scratch
from quotelens.settings import Settings


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--settings", required=True, type=Path, help="JSON file with the run's settings"
    )
    common_parser.add_argument(
        "--store",
        help="folder of the output tables, in place of the settings' store_dir",
    )
    common_parser.add_argument(
        "--run-id", help="a new id reruns a day on purpose; the default is the run day"
    )
    common_parser.add_argument(
        "--output",
        help="new folder that receives the result as Parquet, in place of a preview",
    )

    parser = argparse.ArgumentParser(prog="quotelens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    run_parser = subparsers.add_parser(
        "run",
        parents=[common_parser],
        help="run the daily actions, resuming after finished ones",
    )
    run_parser.add_argument(
        "--actions", nargs="+", choices=ACTIONS, default=DAILY_ACTIONS
    )
    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="run one job or report"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    subparsers.add_parser("list", help="list the jobs and reports")
    return parser


def _run_query(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    if args.command == "run":
        return run_actions(Desk.open(spark, args.data, settings), args.actions)
    return QUERIES[args.name](spark, args.data, settings)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command. Exits before starting Spark if the arguments or settings are invalid."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {query.__doc__}")
        return

    try:
        settings = Settings.from_dict(
            json.loads(args.settings.read_text(encoding="utf-8"))
        )
    except (OSError, ValueError) as error:
        parser.error(f"{args.settings}: {error}")
    settings = replace(
        settings,
        store_dir=args.store or settings.store_dir,
        run_id=args.run_id or settings.run_id,
    )
    if args.command == "run" and not settings.store_dir:
        parser.error("a run needs --store, or a store_dir in its settings")

    spark = build_session()
    with temporary_scratch(spark):
        result_df = _run_query(spark, args, settings)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()
