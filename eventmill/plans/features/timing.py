"""Time features: device timestamp parsing, gaps between a user's conversations, and date shifting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.events import FIRST_START, START, USER_KEY, has, is_event_type
from eventmill.functions.clock import (
    DAY_S,
    HOUR_S,
    add_seconds,
    elapsed_sql,
    hours_between,
    parse_clock_text,
    parse_clock_text_sql,
    time_bucket,
)
from eventmill.functions.ordering import sort_key
from eventmill.operators.copies import expand_duplicates
from eventmill.operators.joins import salted_join
from eventmill.operators.windows import with_row_number
from eventmill.sources.tables import read_app_events


def parse_start_times(events: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each start event's keys and parsed ``started_at`` (null if the device timestamp is unparsable)."""
    return events.filter(is_event_type(START)).select(
        *scope,
        "distinct_id",
        "conversation_id",
        parse_clock_text("conversation_started_at").alias("started_at"),
    )


START_TIMES_SQL = f"""
SELECT distinct_id, conversation_id, {parse_clock_text_sql("conversation_started_at")} AS started_at
FROM app_events WHERE event_name = '{START}'
"""


def hourly_start_aggregates() -> list[Column]:
    """Return aggregates over ``parse_start_times`` rows for the first start and last start time per user and hour.

    Starts in the same hourly bucket are less than an hour apart, so only the first can have a gap of a full hour.
    Computing gaps therefore needs just one row per user and hour, even for high-volume shared accounts.
    """
    return [
        F.min(sort_key("started_at", "conversation_id")).alias("first"),
        F.max("started_at").alias("last_at"),
    ]


def gap_before_hour(user_keys: Sequence[str]) -> Column:
    """Return the whole hours between a user's previous start and the first start in each hour.

    Expects the output of ``hourly_start_aggregates``, grouped by user and ``hour``.
    """
    return hours_between(
        F.lag("last_at").over(Window.partitionBy(*user_keys).orderBy("hour")),
        "first.started_at",
    )


def starts_after_gap(starts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return parsed starts that come at least an hour after the user's previous start, with ``hours_since_last``."""
    user_keys = [*scope, "distinct_id"]
    return (
        starts.filter(has("distinct_id"))
        .groupBy(*user_keys, time_bucket("started_at").alias("hour"))
        .agg(*hourly_start_aggregates())
        .select(
            *user_keys,
            "first.conversation_id",
            "first.started_at",
            gap_before_hour(user_keys).alias("hours_since_last"),
        )
        .filter(F.col("hours_since_last") > 0)
    )


def start_gaps(
    starts: DataFrame, columns: Sequence[str], scope: Sequence[str], copies: Column
) -> DataFrame:
    """Count ``parse_start_times`` rows by ``columns`` and ``hours_since_last``, weighting each row by ``copies``.

    The gap is null if the start time is null, and 0 for a user's earliest start and for unknown users. Ties on
    start time are broken by conversation id, nulls last.
    """
    zero_gap = F.when(has("started_at"), F.lit(0).cast("bigint"))
    baseline = starts.select(
        *columns, zero_gap.alias("hours_since_last"), copies.alias("copies")
    )
    # Each nonzero gap emits +1 at its actual value and -1 at 0, so only one of any duplicate starts gets the gap.
    adjustments = starts_after_gap(starts, scope).select(
        *columns,
        F.stack(
            F.lit(2), F.col("hours_since_last"), F.lit(1), zero_gap, F.lit(-1)
        ).alias("hours_since_last", "copies"),
    )
    return (
        baseline.unionByName(adjustments)
        .groupBy(*columns, "hours_since_last")
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") > 0)
    )


def hours_since_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conversation start with the whole hours since the same user's previous start."""
    starts = parse_start_times(read_app_events(spark, data_dir))
    return expand_duplicates(
        start_gaps(starts, starts.columns, scope=(), copies=F.lit(1))
    )


def gap_sql(scope: Sequence[str] = ()) -> str:
    """Build the DuckDB window expression for ``hours_since_last`` over ``parse_start_times`` rows."""
    user_keys = ", ".join([*scope, "distinct_id"])
    previous_start = f"lag(started_at) OVER (PARTITION BY {user_keys} ORDER BY started_at, conversation_id)"
    return f"""CASE WHEN started_at IS NULL THEN NULL WHEN distinct_id IS NULL THEN 0
                    ELSE coalesce({elapsed_sql(previous_start, "started_at", HOUR_S)}, 0) END"""


HOURS_SINCE_LAST_SQL = (
    f"SELECT *, {gap_sql()} AS hours_since_last FROM ({START_TIMES_SQL})"
)


def number_timeline(starts: DataFrame) -> DataFrame:
    """Add global (``position``) and per-user (``user_position``) row numbers to starts, ordered by user and time."""
    sort_columns = ("started_at", "conversation_id")
    numbered = with_row_number(
        starts, USER_KEY, [F.asc_nulls_last(column) for column in sort_columns]
    )
    return numbered.select(
        "position",
        F.col("key_position").alias("user_position"),
        "distinct_id",
        *sort_columns,
    )


def sort_user_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversation starts, numbered in a total order by user and start time."""
    return number_timeline(parse_start_times(read_app_events(spark, data_dir)))


SORT_USER_TIMELINE_SQL = f"""
SELECT position, row_number() OVER (PARTITION BY distinct_id ORDER BY position) AS user_position,
       distinct_id, started_at, conversation_id
FROM (SELECT *, row_number() OVER (ORDER BY distinct_id, started_at, conversation_id) AS position
      FROM ({START_TIMES_SQL}))
"""


def parse_device_clocks(events: DataFrame) -> DataFrame:
    """Parse each event's two device timestamps, count parse failures, and compute the hours between the two."""
    parsed = events.withColumns(
        {
            "local_at": parse_clock_text("local_time"),
            "started_at": parse_clock_text("conversation_started_at"),
        }
    )
    invalid_local_time = has("local_time") & ~has("local_at")
    invalid_start_time = has("conversation_started_at") & ~has("started_at")
    return parsed.select(
        "insert_id",
        "event_name",
        "local_at",
        "started_at",
        (invalid_local_time.cast("int") + invalid_start_time.cast("int")).alias(
            "bad_texts"
        ),
        hours_between("started_at", "local_at").alias("hours_elapsed"),
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the device timestamps of all events and flag parse failures."""
    return parse_device_clocks(read_app_events(spark, data_dir))


PARSE_TIMESTAMPS_SQL = f"""
SELECT insert_id, event_name,
       {parse_clock_text_sql("local_time")} AS local_at,
       {parse_clock_text_sql("conversation_started_at")} AS started_at,
       (local_time IS NOT NULL AND local_at IS NULL)::INT
           + (conversation_started_at IS NOT NULL AND started_at IS NULL)::INT AS bad_texts,
       {elapsed_sql("started_at", "local_at", HOUR_S)} AS hours_elapsed
FROM app_events
"""


def shift_days(df: DataFrame, columns: Sequence[str], days: int) -> DataFrame:
    """Shift timestamp columns by whole days, preserving times of day, nulls and elapsed times."""
    return df.withColumns(
        {column: add_seconds(column, days * DAY_S) for column in columns}
    )


def time_since_first_start(events: DataFrame) -> DataFrame:
    """Return each known user's starts with their earliest parsable first-start time and the hours since then."""
    known_user_events = events.filter(has("distinct_id"))
    first_starts = (
        known_user_events.filter(is_event_type(FIRST_START))
        .groupBy("distinct_id")
        .agg(F.min(parse_clock_text("local_time")).alias("first_start_at"))
    )
    return salted_join(
        parse_start_times(known_user_events), first_starts, USER_KEY, "left"
    ).select(
        "distinct_id",
        "conversation_id",
        "first_start_at",
        "started_at",
        hours_between("first_start_at", "started_at").alias("hours_since_start"),
    )


TIME_SINCE_FIRST_START_SQL = f"""
WITH first_starts AS (
    SELECT distinct_id, min({parse_clock_text_sql("local_time")}) AS first_start_at
    FROM app_events WHERE event_name = '{FIRST_START}' GROUP BY ALL
)
SELECT distinct_id, conversation_id, first_start_at, started_at,
       {elapsed_sql("first_start_at", "started_at", HOUR_S)} AS hours_since_start
FROM ({START_TIMES_SQL}) LEFT JOIN first_starts USING (distinct_id)
WHERE distinct_id IS NOT NULL
"""


def shift_timestamps(spark: SparkSession, data_dir: str, days: int = 134) -> DataFrame:
    """Shift conversation timestamps by ``days``, for example to replay old data as if it were recent."""
    starts = time_since_first_start(read_app_events(spark, data_dir))
    return shift_days(starts, ["first_start_at", "started_at"], days)


SHIFT_TIMESTAMPS_SQL = f"""
SELECT * REPLACE (first_start_at + INTERVAL 134 DAY AS first_start_at, started_at + INTERVAL 134 DAY AS started_at)
FROM ({TIME_SINCE_FIRST_START_SQL})
"""
