"""Stage raw exports in the landing area, scan them, and apply the retention policy."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.functions.clock import from_epoch_seconds
from eventmill.scratch import materialize, create_scratch_folder
from eventmill.settings import Settings
from eventmill.sources import files
from eventmill.sources.landing import (
    filter_latest_runs,
    quarantine_invalid,
    read_all_runs,
    require_valid,
    stage_lines,
)
from eventmill.sources.ndjson import (
    IDENTITY_COLUMNS_SQL,
    PARSED_LINES_SQL,
    identity_columns,
    parse_lines,
)
from eventmill.sources.tables import read_export_lines, read_table, replace_table

MIN_RETENTION_DAYS = 5


def land_export_lines(spark: SparkSession, data_dir: str) -> Settings:
    """Stage ``export_lines`` in a scratch workspace and return the workspace settings."""
    return _create_workspace(read_export_lines(spark, data_dir))


def land_latest_lines(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> Settings:
    """Like ``land_export_lines``, but stage only the latest run of each day, or of ``day`` if given."""
    lines = read_export_lines(spark, data_dir)
    return _create_workspace(
        filter_latest_runs(lines.filter(F.col("export_day") == day) if day else lines)
    )


def _create_workspace(lines: DataFrame) -> Settings:
    settings = Settings.under(create_scratch_folder(lines.sparkSession, "workspace"))
    stage_lines(lines, settings.landing, compressed=True)
    return settings


def landing_report(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Report each staged run's timestamp, line count and byte count, flagging the latest run of each day."""
    run_sizes = lines.groupBy("export_day", "run_id").agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line_text")).alias("byte_count"),
    )
    is_latest = F.col("run_id") == F.max("run_id").over(
        Window.partitionBy("export_day")
    )
    return run_sizes.join(runs, "run_id", "left").select(
        "export_day",
        "run_id",
        "run_at",
        "line_count",
        "byte_count",
        is_latest.alias("is_latest"),
    )


def stage_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every export so that any run can be replayed, and return a summary of the landing area."""
    staged_lines = read_all_runs(spark, land_export_lines(spark, data_dir).landing)
    return landing_report(staged_lines, read_table(spark, data_dir, "export_runs"))


STAGE_RAW_EVENTS_SQL = """
SELECT export_day, run_id, run_at, count(*) AS line_count, sum(strlen(line_text))::BIGINT AS byte_count,
       run_id = max(run_id) OVER (PARTITION BY export_day) AS is_latest
FROM export_lines LEFT JOIN export_runs USING (run_id)
GROUP BY export_day, run_id, run_at
"""


def scan_landing(spark: SparkSession, settings: Settings) -> DataFrame:
    """Parse each non-blank staged line into a row with a ``valid`` flag, and quarantine malformed lines."""
    parsed = parse_lines(read_all_runs(spark, settings.landing))
    scanned = materialize(
        parsed.select(
            "export_day",
            "run_id",
            "valid",
            *identity_columns(),
            F.array_size(F.map_keys("properties")).alias("property_count"),
            F.when(~F.col("valid"), F.col("line_text")).alias("line_text"),
        )
    )
    if settings.strict:
        require_valid(scanned)
    quarantine_invalid(scanned, settings.quarantine)
    return scanned.select(
        "export_day",
        "run_id",
        "valid",
        "event",
        "distinct_id",
        "insert_id",
        from_epoch_seconds("epoch_s").alias("event_time"),
        "property_count",
    )


def scan_events_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the NDJSON files of all runs and parse them with the event schema."""
    return scan_landing(spark, land_export_lines(spark, data_dir))


SCAN_EVENTS_NDJSON_SQL = f"""
SELECT export_day, run_id, valid, event, distinct_id, insert_id, make_timestamp(epoch_s * 1000000) AS event_time,
       len(json_keys(properties))::INT AS property_count
FROM (SELECT export_day, run_id, valid, properties, {IDENTITY_COLUMNS_SQL} FROM ({PARSED_LINES_SQL}))
"""


def parse_retention_days(setting: int | str | None) -> int:
    """Parse the retention period. Invalid or too-low values fall back to the minimum to guard against data loss."""
    try:
        return max(int(setting), MIN_RETENTION_DAYS)
    except (TypeError, ValueError):
        return MIN_RETENTION_DAYS


def retain_lines(
    lines: DataFrame, today: date, retention_days: int | str, table: str
) -> DataFrame:
    """Overwrite ``table`` with the unexpired lines, partitioned by day.

    If the source is also partitioned by day, partition pruning skips the expired days.
    """
    retained_lines = lines.filter(
        F.datediff(F.lit(today), "export_day") <= parse_retention_days(retention_days)
    )
    return replace_table(retained_lines, table, partition_by=["export_day"])


def retain_landing(
    spark: SparkSession, settings: Settings, today: date, table: str
) -> DataFrame:
    """Overwrite ``table`` with the landing area's unexpired lines. The landing area is not modified."""
    files.require_disjoint_paths(spark, settings.landing, table)
    return retain_lines(
        read_all_runs(spark, settings.landing), today, settings.retention_days, table
    )


def retention_periods(settings: Sequence[str]) -> Column:
    """Return a generator expression that yields one ``(setting, keep_days)`` row per retention setting."""
    periods = [
        F.struct(
            F.lit(text).alias("setting"),
            F.lit(parse_retention_days(text)).alias("keep_days"),
        )
        for text in settings
    ]
    return F.inline(F.array(*periods))


def retention_report(
    lines: DataFrame, today: date, settings: Sequence[str]
) -> DataFrame:
    """Report the expiry status and retained line count for each retention setting and day."""
    age_days = F.datediff(F.lit(today), "export_day")
    is_expired = age_days > F.col("keep_days")
    return (
        lines.groupBy("export_day")
        .agg(F.count("*").alias("line_count"))
        .select("*", retention_periods(settings))
        .select(
            "setting",
            "export_day",
            "keep_days",
            age_days.alias("age_days"),
            is_expired.alias("expired"),
            "line_count",
            F.when(is_expired, 0).otherwise(F.col("line_count")).alias("kept_lines"),
        )
    )


def retention_filter(
    spark: SparkSession,
    data_dir: str,
    today: date = date(2024, 3, 11),
    settings: Sequence[str] = ("5", "2", "9", "ten"),
) -> DataFrame:
    """Write the lines retained under the first setting and return a report comparing all settings."""
    lines = read_export_lines(spark, data_dir)
    retain_lines(
        lines, today, settings[0], f"{create_scratch_folder(spark, 'retained')}/lines"
    )
    return retention_report(lines, today, settings)


RETENTION_FILTER_SQL = """
SELECT setting, export_day, greatest(coalesce(try_cast(setting AS INT), 5), 5) AS keep_days,
       (DATE '2024-03-11' - export_day)::INT AS age_days, age_days > keep_days AS expired, line_count,
       CASE WHEN expired THEN 0 ELSE line_count END AS kept_lines
FROM (SELECT unnest(['5', '2', '9', 'ten']) AS setting, export_day, count(*) AS line_count
      FROM export_lines GROUP BY export_day)
"""
