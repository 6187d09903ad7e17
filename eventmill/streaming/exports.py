"""Incrementally refresh the daily CSV exports as downloads and reruns land."""

from pyspark.sql import DataFrame, SparkSession

from eventmill.functions.encoders import STANDARD_PATHS
from eventmill.plans.exports.build import export_days
from eventmill.scratch import create_scratch_folder
from eventmill.settings import Settings
from eventmill.sources.exports import read_daily_exports
from eventmill.sources.landing import Run, latest_runs, stream_arrivals
from eventmill.sources.tables import read_export_lines
from eventmill.streaming.replay import replay_runs
from eventmill.streaming.runner import process_available_batches


def refresh_exports(spark: SparkSession, settings: Settings) -> None:
    """Re-export every day whose latest run has received new lines since the last call.

    A late start event changes the target and gaps of rows already written, so each affected day is fully recomputed
    from the landing zone. This also makes batch retries idempotent. Runs that are already superseded when they land
    are ignored.
    """

    def export_batch(batch_df: DataFrame, _batch_id: int) -> None:
        incoming_runs = {Run(*row) for row in batch_df.distinct().collect()}
        if runs_to_export := incoming_runs & set(
            latest_runs(spark, settings.landing).values()
        ):
            export_days(spark, settings, runs_to_export)

    process_available_batches(
        stream_arrivals(spark, settings.landing), settings.progress, export_batch
    )


def incremental_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all downloads incrementally and return the stored daily exports. The result matches a backfill."""
    settings = Settings.under(create_scratch_folder(spark, "workspace"))
    for _ in replay_runs(read_export_lines(spark, data_dir), settings.landing):
        refresh_exports(spark, settings)
    return read_daily_exports(spark, settings.exports, STANDARD_PATHS)
