"""Command-line interface. Exits with a non-zero status on any failure so that the scheduler can detect it."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from eventmill.catalog import find_queries
from eventmill.errors import JobError
from eventmill.plans.audits.extracts import (
    extract_status,
    missing_columns,
    report_missing_columns,
    validate_extracts,
)
from eventmill.plans.exports.delivery import deliver
from eventmill.plans.exports.expiry import retain_exports, export_write_times
from eventmill.plans.exports.jobs import (
    NoLines,
    rerun_days,
    run_backfill,
    run_daily,
    run_history,
)
from eventmill.plans.features.conversations import parse_feature_events
from eventmill.plans.ingest.download import download_run
from eventmill.plans.ingest.erasure import erase_from_stores, workspace_stores
from eventmill.plans.ingest.run_days import TARGETS, parse_day_argument, resolve_run_day
from eventmill.plans.ingest.staging import retain_landing
from eventmill.session import build_session
from eventmill.settings import Settings
from eventmill.sources.export_api import HttpTransport
from eventmill.sources.landing import Run, list_landed_runs, latest_runs, read_runs
from eventmill.streaming.exports import refresh_exports

CREDENTIAL_VARIABLE = "EVENTMILL_EXPORT_CREDENTIAL"


def daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export and deliver one day of data, downloading it first if export_url is set."""
    today = date.today()
    if args.settings.export_url:
        if CREDENTIAL_VARIABLE not in os.environ:
            raise JobError(
                f"Set {CREDENTIAL_VARIABLE} to download from {args.settings.export_url}."
            )
        run = Run(
            resolve_run_day(args.target, args.day, today),
            int(f"{datetime.now(UTC):%Y%m%d%H%M%S}"),
        )
        transport = HttpTransport(args.settings.export_url, per_event=True)
        download_run(
            spark,
            transport,
            os.environ[CREDENTIAL_VARIABLE],
            run,
            args.settings.landing,
        )
        if run not in list_landed_runs(spark, args.settings.landing):
            raise NoLines(f"The provider has no events for {run.export_day}.")
    run_daily(spark, args.settings, args.target, args.day, today)


def rerun(spark: SparkSession, args: argparse.Namespace) -> None:
    """Re-export the given days from their latest landed runs."""
    rerun_days(spark, args.settings, args.days)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export landed data for a date range in a single job."""
    run_backfill(spark, args.settings, args.first_day, args.last_day)


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the full history of landed data as a single batch."""
    run_history(spark, args.settings)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the days that have received new records since the last refresh."""
    refresh_exports(spark, args.settings)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deliver all stored daily exports."""
    deliver(spark, args.settings, args.target)


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate that each day in a range has a non-empty, well-formed extract, and report missing properties."""
    latest_run_by_day = latest_runs(spark, args.settings.landing)
    runs = [
        run
        for day, run in latest_run_by_day.items()
        if args.first_day <= day <= args.last_day
    ]
    lines = read_runs(spark, args.settings.landing, runs)
    report_missing_columns(
        missing_columns(parse_feature_events(lines), runs),
        fail=args.settings.require_columns,
    )
    validate_extracts(extract_status(lines, args.first_day, args.last_day))


def retain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write landed records within the retention period to a table."""
    retain_landing(spark, args.settings, date.today(), args.table)


def expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write daily exports within the retention period to a table."""
    write_times = export_write_times(args.settings, spark.read.parquet(args.calls))
    retain_exports(
        args.settings.exports,
        write_times,
        datetime.now(),
        args.settings.retention_days,
        args.table,
    )


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete a user's records from the landing zone, the quarantine and all exports."""
    erase_from_stores(spark, workspace_stores(spark, args.settings), args.user)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a directory of Parquet tables, and preview the result or write it to a new directory."""
    result = find_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventmill", description="Days are written DD-MM-YYYY."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.").set_defaults(run=None)
    day_options = {"type": parse_day_argument}
    target_options = {"choices": TARGETS}
    arguments_by_handler = {
        daily: {
            "target": target_options,
            "day": {"nargs": "?", "help": "default: yesterday"},
        },
        rerun: {"days": {"nargs": "+"}},
        backfill: {"--first-day": day_options, "--last-day": day_options},
        history: {},
        refresh: {},
        publish: {"target": target_options},
        check: {"first_day": day_options, "last_day": day_options},
        retain: {"table": {}},
        expire: {"calls": {"help": "a table of run_id and run_at"}, "table": {}},
        erase: {"user": {}},
        query: {
            "name": {"choices": sorted(find_queries()), "metavar": "name"},
            "data_dir": {},
            "--output": {},
        },
    }
    for handler, arguments in arguments_by_handler.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name, options in arguments.items():
            subparser.add_argument(name, **options)
        if handler is not query:
            subparser.add_argument(
                "--settings",
                type=_settings_file,
                default="eventmill.toml",
                help="a TOML file",
            )
    return parser


def _settings_file(path: str) -> Settings:
    try:
        return Settings.load(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot use {path}: {error}") from error


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        print(
            "\n".join(
                f"{name:32}{func.__doc__.splitlines()[0]}"
                for name, func in sorted(find_queries().items())
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("eventmill").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except JobError as error:
        raise SystemExit(f"eventmill: {error}") from error
