"""Export jobs: daily run, rerun of selected days, date range backfill, and full history."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventmill.errors import JobError
from eventmill.functions.encoders import STANDARD_PATHS
from eventmill.plans.exports.build import (
    ExportResult,
    export_as_one_batch,
    export_days,
    export_event_history,
)
from eventmill.plans.exports.delivery import deliver
from eventmill.plans.features.conversations import (
    conversation_features_sql,
    feature_events_sql,
)
from eventmill.plans.ingest.run_days import (
    date_range,
    parse_day_argument,
    resolve_run_day,
)
from eventmill.plans.ingest.staging import land_export_lines, land_latest_lines
from eventmill.plans.schema.vocabulary import restore_template
from eventmill.scratch import create_scratch_folder
from eventmill.settings import Settings
from eventmill.sources.exports import read_daily_exports
from eventmill.sources.landing import list_landed_runs, latest_runs
from eventmill.sources.ndjson import LATEST_VALID_LINES_SQL, VALID_LINES_SQL
from eventmill.sources.tables import read_app_events

log = logging.getLogger(__name__)


class NoLines(JobError):
    """Raised when no data has landed for the day or days that a job needs."""


def run_daily(
    spark: SparkSession,
    settings: Settings,
    target: str,
    day: str | None = None,
    today: date | None = None,
) -> ExportResult:
    """Export one day from its latest run and deliver it to ``target`` (``local``, ``gcp`` or ``aws``).

    ``day`` is ``DD-MM-YYYY`` and defaults to the day before ``today``. Nothing is written if it has no lines,
    or if ``settings.require_columns`` is enabled and the run is missing a required property.
    """
    run_day = resolve_run_day(target, day, today or date.today())
    run = latest_runs(spark, settings.landing).get(run_day)
    if run is None:
        raise NoLines(f"No lines have landed for {run_day}.")
    export = export_days(spark, settings, [run], skip_blocked=False)
    deliver(spark, settings, target, [run_day])
    return export


def rerun_days(
    spark: SparkSession, settings: Settings, days: Iterable[str]
) -> ExportResult:
    """Overwrite the exports for ``days`` (``DD-MM-YYYY``) from their latest runs to pick up late-arriving events."""
    return _export_latest_runs(
        spark, settings, [parse_day_argument(day) for day in days], own_paths=True
    )


def run_backfill(
    spark: SparkSession,
    settings: Settings,
    first_day: date | None = None,
    last_day: date | None = None,
) -> ExportResult:
    """Overwrite the exports for a date range in one job. Defaults to all landed days."""
    runs_by_day = latest_runs(spark, settings.landing)
    if not runs_by_day:
        raise NoLines(f"No lines have landed in {settings.landing}.")
    return _export_latest_runs(
        spark,
        settings,
        date_range(first_day or min(runs_by_day), last_day or max(runs_by_day)),
    )


def run_history(
    spark: SparkSession, settings: Settings, after: ExportResult | None = None
) -> ExportResult:
    """Export all landed days as one batch. Unlike daily exports, this keeps conversations after a user's first day.

    To reuse parsed events, pass the result of a just-completed full backfill with the same settings as ``after``.
    """
    runs_by_day = latest_runs(spark, settings.landing)
    if not runs_by_day:
        raise NoLines(f"No lines have landed in {settings.landing}.")
    return export_as_one_batch(spark, settings, runs_by_day.values(), after)


def _export_latest_runs(
    spark: SparkSession, settings: Settings, days: list[date], own_paths: bool = False
) -> ExportResult:
    runs_by_day = latest_runs(spark, settings.landing)
    missing = sorted(set(days) - set(runs_by_day))
    if missing:
        log.warning("No lines have landed for %s", ", ".join(map(str, missing)))
    runs = {runs_by_day[day] for day in days if day in runs_by_day}
    return replace(
        export_days(spark, settings, runs, own_paths, skip_blocked=len(runs) > 1),
        missing_days=missing,
    )


def _export_sql(valid_lines_sql: str, scope: Sequence[str] = ()) -> str:
    return conversation_features_sql(feature_events_sql(valid_lines_sql), scope)


def daily_features(
    spark: SparkSession, data_dir: str, today: date = date(2024, 3, 11)
) -> DataFrame:
    """Run the daily job on yesterday's raw lines and return the feature export with the standard path indicators."""
    base_settings = land_latest_lines(
        spark, data_dir, resolve_run_day("local", None, today)
    )
    settings = replace(base_settings, template=restore_template(spark, data_dir))
    return run_daily(spark, settings, "local", today=today).rows().drop("day")


DAILY_FEATURES_SQL = _export_sql(
    f"{LATEST_VALID_LINES_SQL} AND export_day = DATE '2024-03-10'"
)


def backfill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all daily feature exports in one job, processing each day independently."""
    return run_backfill(spark, land_latest_lines(spark, data_dir)).rows()


BACKFILL_FEATURES_SQL = _export_sql(LATEST_VALID_LINES_SQL, ["day"])


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature export over all days as one batch."""
    return run_history(spark, land_latest_lines(spark, data_dir)).rows()


HISTORY_FEATURES_SQL = _export_sql(LATEST_VALID_LINES_SQL)


def rerun_day_export(
    spark: SparkSession,
    data_dir: str,
    days: Iterable[str] = ("28-02-2024", "05-03-2024"),
) -> DataFrame:
    """Export every day from its first run, rerun ``days`` from their latest runs, and return the stored exports."""
    rerun_dates = [parse_day_argument(day) for day in days]
    settings = land_export_lines(spark, data_dir)
    first_runs = {
        run.export_day: run
        for run in reversed(list_landed_runs(spark, settings.landing))
    }
    export_days(spark, settings, first_runs.values())
    _export_latest_runs(spark, settings, rerun_dates, own_paths=True)
    return read_daily_exports(spark, settings.exports, STANDARD_PATHS)


RERUN_DAY_EXPORT_SQL = _export_sql(
    f"""
    SELECT * FROM ({VALID_LINES_SQL})
    JOIN (SELECT export_day, CASE WHEN export_day IN (DATE '2024-02-28', DATE '2024-03-05') THEN max(run_id)
                                  ELSE min(run_id) END AS run_id
          FROM export_lines GROUP BY export_day) USING (export_day, run_id)
    """,
    ["day"],
)


def write_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily CSV exports from the event history and read them back. Use when raw lines are unavailable."""
    settings = Settings.under(create_scratch_folder(spark, "workspace"))
    export_event_history(read_app_events(spark, data_dir), settings)
    return read_daily_exports(spark, settings.exports, STANDARD_PATHS)


WRITE_DAILY_CSV_SQL = conversation_features_sql("SELECT * FROM app_events", ["day"])
