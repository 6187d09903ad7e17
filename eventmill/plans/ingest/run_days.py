"""Resolve the run day of the daily job: yesterday by default, or the date given as a ``DD-MM-YYYY`` argument."""

import re
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.errors import JobError
from eventmill.sources.tables import read_export_lines, read_table

TARGETS = ("local", "gcp", "aws")

_DAY_ARGUMENT_PATTERN = "([0-9]{1,2})-([0-9]{1,2})-((?!0000)[0-9]{4})"


class InvalidJobArguments(JobError, ValueError):
    """Raised when a job is invoked with an unknown target or an invalid date."""


def parse_day_argument(text: str) -> date:
    """Parse a ``DD-MM-YYYY`` string into a date."""
    if match := re.fullmatch(_DAY_ARGUMENT_PATTERN, text):
        day, month, year = map(int, match.groups())
        try:
            return date(year, month, day)
        except ValueError as error:
            raise InvalidJobArguments(f"There is no day {text!r}.") from error
    raise InvalidJobArguments(f"Expected a day as DD-MM-YYYY, got {text!r}.")


def resolve_run_day(target: str, day_argument: str | None, today: date) -> date:
    """Return the day to process, defaulting to yesterday. The target is only validated when no day is given."""
    if day_argument is not None:
        return parse_day_argument(day_argument)
    if target not in TARGETS:
        raise InvalidJobArguments(
            f"Expected one of the targets {', '.join(TARGETS)}, got {target!r}."
        )
    return today - timedelta(days=1)


def date_range(first_day: date, last_day: date) -> list[date]:
    """Return the dates from ``first_day`` to ``last_day``, inclusive."""
    return [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]


def audit_job_calls(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Apply the ``resolve_run_day`` rules to a run log, adding each run's ``status`` and downloaded line count."""
    day_arg = F.col("day_arg")
    anchored_pattern = rf"\A{_DAY_ARGUMENT_PATTERN}\z"
    parsed_day = F.when(
        day_arg.rlike(anchored_pattern),
        F.regexp_replace(day_arg, anchored_pattern, "$3-$2-$1").try_cast("date"),
    )
    yesterday = F.when(
        F.col("run_target").isin(*TARGETS), F.date_sub(F.col("run_at").cast("date"), 1)
    )
    line_counts = lines.groupBy("run_id", F.col("export_day").alias("run_day")).count()
    status = (
        F.when(
            F.col("run_day").isNull(),
            F.when(day_arg.isNull(), "bad_target").otherwise("bad_date"),
        )
        .when(F.col("count").isNull(), "no_data")
        .otherwise("ok")
    )
    return (
        runs.withColumn(
            "run_day", F.when(day_arg.isNull(), yesterday).otherwise(parsed_day)
        )
        .join(line_counts, ["run_id", "run_day"], "left")
        .select(
            "run_id",
            "run_day",
            status.alias("status"),
            F.coalesce("count", F.lit(0)).alias("line_count"),
        )
    )


def resolve_run_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run day, status and downloaded line count for each logged run of the daily job."""
    return audit_job_calls(
        read_table(spark, data_dir, "export_runs"), read_export_lines(spark, data_dir)
    )


RESOLVE_RUN_DAYS_SQL = rf"""
WITH calls AS (
    SELECT *, CASE WHEN day_arg IS NULL AND run_target IN {TARGETS} THEN run_at::DATE - 1
                   WHEN regexp_full_match(day_arg, '\d\d?-\d\d?-\d\d\d\d') AND day_arg NOT LIKE '%0000'
                   THEN try_strptime(day_arg, '%d-%m-%Y')::DATE END AS run_day
    FROM export_runs
), counted AS (
    SELECT *, (SELECT count(*) FROM export_lines l WHERE l.run_id = c.run_id AND l.export_day = c.run_day)
                  AS line_count
    FROM calls c
)
SELECT run_id, run_day,
       CASE WHEN run_day IS NULL AND day_arg IS NULL THEN 'bad_target' WHEN run_day IS NULL THEN 'bad_date'
            WHEN line_count = 0 THEN 'no_data' ELSE 'ok' END AS status,
       line_count
FROM counted
"""
