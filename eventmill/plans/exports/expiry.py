"""Apply retention to daily exports. Age is measured from the last write, so a rerun resets it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.functions.clock import DAY_S, elapsed_sql, seconds_between
from eventmill.plans.exports.jobs import BACKFILL_FEATURES_SQL, run_backfill
from eventmill.plans.ingest.staging import (
    parse_retention_days,
    land_latest_lines,
    retention_periods,
)
from eventmill.scratch import create_scratch_folder
from eventmill.settings import Settings
from eventmill.sources import files
from eventmill.sources.exports import read_daily_exports
from eventmill.sources.landing import latest_runs
from eventmill.sources.tables import read_table, replace_table, create_small_dataframe


def export_write_times(settings: Settings, export_runs: DataFrame) -> DataFrame:
    """Return each landed day's export write time: its latest run's ``run_at``, or null if not in ``export_runs``."""
    spark = export_runs.sparkSession
    runs = create_small_dataframe(
        spark, latest_runs(spark, settings.landing).values(), "day date, run_id long"
    )
    return runs.join(export_runs, "run_id", "left").select(
        "day", F.col("run_at").alias("written_at")
    )


def retain_exports(
    exports_dir: str,
    write_times: DataFrame,
    now: datetime,
    retention: int | str,
    table_path: str,
) -> DataFrame:
    """Overwrite ``table_path`` with the unexpired exports, partitioned by day. Exports of unknown age are retained."""
    spark = write_times.sparkSession
    files.require_disjoint_paths(spark, exports_dir, table_path)
    expired_days = [
        row.day
        for row in write_times.filter(
            _age_days(now) > parse_retention_days(retention)
        ).collect()
    ]
    return replace_table(
        read_daily_exports(spark, exports_dir).filter(~F.col("day").isin(expired_days)),
        table_path,
        ["day"],
    )


def expiry_report(
    exports_dir: str, write_times: DataFrame, now: datetime, settings: Sequence[str]
) -> DataFrame:
    """Report the age and expiry status of each non-empty daily export under each retention setting."""
    row_counts = (
        read_daily_exports(write_times.sparkSession, exports_dir, paths=())
        .groupBy("day")
        .count()
    )
    is_expired = F.coalesce(_age_days(now) > F.col("keep_days"), F.lit(False))
    return (
        row_counts.join(write_times, "day", "left")
        .select("*", retention_periods(settings))
        .select(
            "setting",
            "day",
            "keep_days",
            "written_at",
            _age_days(now).alias("age_days"),
            is_expired.alias("expired"),
            F.col("count").alias("row_count"),
            F.when(is_expired, 0).otherwise(F.col("count")).alias("kept_rows"),
        )
    )


def _age_days(now: datetime) -> Column:
    return F.floor(
        seconds_between("written_at", F.lit(now.isoformat()).cast("timestamp_ntz"))
        / DAY_S
    ).cast("int")


def expire_exports(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2024, 3, 11, 12),
    settings: Sequence[str] = ("5", "2", "9", "ten"),
) -> DataFrame:
    """Write the exports retained under the first retention setting and return an expiry report for all settings."""
    job_settings = land_latest_lines(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "expiry")
    run_backfill(spark, job_settings)
    write_times = replace_table(
        export_write_times(job_settings, read_table(spark, data_dir, "export_runs")),
        f"{scratch_dir}/written",
    )
    retain_exports(
        job_settings.exports, write_times, now, settings[0], f"{scratch_dir}/retained"
    )
    return expiry_report(job_settings.exports, write_times, now, settings)


EXPIRE_EXPORTS_SQL = f"""
SELECT setting, day, greatest(coalesce(try_cast(setting AS INT), 5), 5) AS keep_days, run_at AS written_at,
       {elapsed_sql("run_at", "TIMESTAMP '2024-03-11 12:00:00'", DAY_S)}::INT AS age_days,
       coalesce(age_days > keep_days, false) AS expired, row_count,
       CASE WHEN expired THEN 0 ELSE row_count END AS kept_rows
FROM (SELECT unnest(['5', '2', '9', 'ten']) AS setting, day, count(*) AS row_count
      FROM ({BACKFILL_FEATURES_SQL}) GROUP BY day)
JOIN (SELECT export_day AS day, max(run_id) AS run_id FROM export_lines GROUP BY ALL) USING (day)
LEFT JOIN export_runs USING (run_id)
"""
