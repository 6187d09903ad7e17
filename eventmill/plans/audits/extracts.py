"""Data quality checks to run on each day's latest extract before it is exported."""

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.errors import JobError
from eventmill.events import COMPLETION, EXPERIMENT, FIRST_START, START, SUBSCRIPTION
from eventmill.functions.json_values import has_value, property_of
from eventmill.functions.names import export_name
from eventmill.plans.ingest.run_days import date_range
from eventmill.sources.landing import Run, first_and_latest_runs, in_runs
from eventmill.sources.ndjson import (
    LATEST_VALID_LINES_SQL,
    PARSED_LINES_SQL,
    pruned_properties_schema,
    parse_lines,
    valid_lines,
)
from eventmill.sources.tables import read_export_lines, create_small_dataframe

# The properties that the feature export reads from each event type.
REQUIRED_PROPERTIES = {
    FIRST_START: ("distinct_id", "Date: Local Time"),
    START: (
        "distinct_id",
        "Conversation ID",
        "$app_version",
        "Conversation Index",
        "Conversation Started at",
    ),
    COMPLETION: ("distinct_id", "Conversation ID", "Paths Completed"),
    EXPERIMENT: ("distinct_id", "Conversation ID", "Value"),
    SUBSCRIPTION: ("distinct_id", "Conversation ID", "Frequency"),
}
REQUIRED_PAIRS = [
    (event, key) for event, keys in REQUIRED_PROPERTIES.items() for key in keys
]
_REQUIRED_KEYS = list(dict.fromkeys(key for _, key in REQUIRED_PAIRS))

log = logging.getLogger(__name__)


class MissingColumns(JobError):
    """Raised when an extract lacks properties required by the features and the job is configured to fail on this."""


class IncompleteExtracts(JobError):
    """Raised when any day to export has an empty or malformed extract."""


def extract_status(lines: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return the latest run's line counts and status (``ok``, ``empty`` or ``malformed``) for each day in the range."""
    latest_runs = [
        run
        for run in first_and_latest_runs(lines)[1]
        if first_day <= run.export_day <= last_day
    ]
    run_id_by_day = dict(latest_runs)
    calendar = [
        (day, run_id_by_day.get(day)) for day in date_range(first_day, last_day)
    ]
    counts = (
        parse_lines(lines.filter(in_runs(latest_runs)), pruned_properties_schema())
        .groupBy(F.col("export_day").alias("day"))
        .agg(
            F.count_if("valid").alias("valid_lines"),
            F.count_if(~F.col("valid")).alias("invalid_lines"),
        )
    )
    status = (
        F.when(F.col("invalid_lines") > 0, "malformed")
        .when(F.col("valid_lines") == 0, "empty")
        .otherwise("ok")
    )
    return (
        create_small_dataframe(lines.sparkSession, calendar, "day date, run_id long")
        .join(counts, "day", "left")
        .fillna(0, ["valid_lines", "invalid_lines"])
        .withColumn("status", status)
    )


def validate_extracts(status_report: DataFrame) -> None:
    """Raise ``IncompleteExtracts`` listing any days in an ``extract_status`` report that are not ``ok``."""
    if failed_days := sorted(
        status_report.filter(F.col("status") != "ok").select("day", "status").collect()
    ):
        raise IncompleteExtracts(
            ", ".join(f"{row.day} is {row.status}" for row in failed_days)
        )


def require_rows(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 26),
    last_day: date = date(2024, 3, 10),
) -> DataFrame:
    """Report whether each requested day has a non-empty, well-formed extract."""
    return extract_status(read_export_lines(spark, data_dir), first_day, last_day)


REQUIRE_ROWS_SQL = f"""
SELECT day, (SELECT max(run_id) FROM export_lines WHERE export_day = day) AS run_id,
       count(*) FILTER (valid) AS valid_lines, count(*) FILTER (NOT valid) AS invalid_lines,
       CASE WHEN invalid_lines > 0 THEN 'malformed' WHEN valid_lines = 0 THEN 'empty' ELSE 'ok' END AS status
FROM (SELECT unnest(generate_series(DATE '2024-02-26', DATE '2024-03-10', INTERVAL 1 DAY))::DATE AS day)
LEFT JOIN ({PARSED_LINES_SQL} AND is_latest) ON export_day = day
GROUP BY day
"""


def required_keys_bitmask() -> Column:
    """Return a bitmask of the required keys present in a parsed line, including keys with a null value."""
    return F.expr(
        " + ".join(
            f"nvl2(properties['{key}'], {1 << bit}, 0)"
            for bit, key in enumerate(_REQUIRED_KEYS)
        )
    )


def missing_columns(events: DataFrame, runs: Collection[Run]) -> dict[Run, list[str]]:
    """Return each run's export columns whose key is absent from ``required_keys`` in every event of that type.

    Subscriptions are rare, so their columns are not reported as missing for a run with no subscription events.
    """
    mask_rows = (
        events.groupBy("export_day", "run_id", "event_name")
        .agg(F.bit_or("required_keys"))
        .collect()
    )
    key_masks = {
        (Run(day, run_id), event): mask for day, run_id, event, mask in mask_rows
    }

    def is_missing(run: Run, event: str, key: str) -> bool:
        if (run, event) not in key_masks:
            return event != SUBSCRIPTION
        return not key_masks[run, event] >> _REQUIRED_KEYS.index(key) & 1

    return {
        run: sorted(
            {export_name(*pair) for pair in REQUIRED_PAIRS if is_missing(run, *pair)}
        )
        for run in runs
    }


def report_missing_columns(missing: Mapping[Run, Sequence[str]], fail: bool) -> None:
    """Log each run's missing columns, and raise ``MissingColumns`` if there are any and ``fail`` is set."""
    messages = [
        f"Run {run.run_id} of {run.export_day} lacks {', '.join(cols)}."
        for run, cols in missing.items()
        if cols
    ]
    for message in messages:
        log.warning(message)
    if messages and fail:
        raise MissingColumns(" ".join(messages))


def property_coverage(lines: DataFrame) -> DataFrame:
    """Count total events and events with a non-null value per day, event type and required property."""
    latest_runs = first_and_latest_runs(lines)[1]
    expected = create_small_dataframe(
        lines.sparkSession,
        [(run.export_day, *pair) for run in latest_runs for pair in REQUIRED_PAIRS],
        "day date, event string, property string",
    )
    non_null_counts = [
        F.struct(
            F.lit(key).alias("property"),
            F.count_if(has_value(property_of(key))).alias("filled"),
        )
        for key in _REQUIRED_KEYS
    ]
    counts = (
        valid_lines(
            lines.filter(in_runs(latest_runs)),
            pruned_properties_schema(*_REQUIRED_KEYS),
        )
        .filter(F.col("event").isin(*REQUIRED_PROPERTIES))
        .groupBy(F.col("export_day").alias("day"), "event")
        .agg(
            F.count("*").alias("event_count"),
            F.array(*non_null_counts).alias("properties"),
        )
        .select("day", "event", "event_count", F.inline("properties"))
    )
    return (
        expected.join(counts, ["day", "event", "property"], "left")
        .fillna(0, ["event_count", "filled"])
        .withColumn("missing", F.col("filled") == 0)
    )


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily coverage of the properties required by the feature export, flagging those missing entirely."""
    return property_coverage(read_export_lines(spark, data_dir))


REQUIRE_COLUMNS_SQL = f"""
SELECT export_day AS day, event, property, count(line_id) AS event_count,
       count(*) FILTER (json_type(properties, '/' || property) <> 'NULL') AS filled, filled = 0 AS missing
FROM (SELECT export_day, pair[1] AS event, pair[2] AS property
      FROM (SELECT export_day, unnest({[list(pair) for pair in REQUIRED_PAIRS]}) AS pair
            FROM (SELECT DISTINCT export_day FROM export_lines)))
LEFT JOIN ({LATEST_VALID_LINES_SQL}) USING (export_day, event)
GROUP BY export_day, event, property
"""
