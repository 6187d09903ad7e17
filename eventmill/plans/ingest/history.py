"""Event history storage: partitioning by day and deduplication of redelivered events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import EVENT_TYPES, is_event_type
from eventmill.scratch import create_scratch_folder
from eventmill.sources.tables import read_app_events, replace_table

DELIVERY_KEY = ("event_name", "event_time", "distinct_id", "insert_id")


def write_partitioned_by_day(events: DataFrame, table_path: str) -> DataFrame:
    """Replace the table with the events, partitioned by ``export_day``. Large partitions span multiple files."""
    return replace_table(
        events.hint("rebalance", "export_day"), table_path, partition_by=["export_day"]
    )


def select_events(
    events: DataFrame, first_day: date, last_day: date, names: Sequence[str]
) -> DataFrame:
    """Filter events by name and date range. Partition pruning applies if the table is partitioned by day."""
    return events.filter(
        F.col("export_day").between(first_day, last_day) & is_event_type(*names)
    )


def select_day_events(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 12, 29),
    last_day: date = date(2024, 1, 4),
    names: Sequence[str] = EVENT_TYPES,
) -> DataFrame:
    """Write the event history partitioned by day, then filter it by date range and event name."""
    history = write_partitioned_by_day(
        read_app_events(spark, data_dir),
        f"{create_scratch_folder(spark, 'history')}/events",
    )
    return select_events(history, first_day, last_day, names).select(
        "export_day",
        "event_name",
        "insert_id",
        "distinct_id",
        "conversation_id",
        "event_time",
    )


SELECT_DAY_EVENTS_SQL = f"""
SELECT export_day, event_name, insert_id, distinct_id, conversation_id, event_time
FROM app_events WHERE export_day BETWEEN DATE '2023-12-29' AND DATE '2024-01-04' AND event_name IN {EVENT_TYPES}
"""


def first_deliveries(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest processed row and adding the delivery count and last processing time.

    Uses an aggregation instead of a window, so partial aggregation reduces duplicates before the shuffle.
    """
    payload_columns = [
        column
        for column in events.columns
        if column not in (*DELIVERY_KEY, "processed_at")
    ]
    return (
        events.groupBy(*DELIVERY_KEY)
        .agg(
            F.min(F.struct("processed_at", *payload_columns)).alias("first"),
            F.count("*").alias("deliveries"),
            F.max("processed_at").alias("last_processed_at"),
        )
        .select(*DELIVERY_KEY, "first.*", "deliveries", "last_processed_at")
        .select(*events.columns, "deliveries", "last_processed_at")
    )


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated table and return each event's delivery count and first and last processing times."""
    events = first_deliveries(read_app_events(spark, data_dir))
    return replace_table(
        events, f"{create_scratch_folder(spark, 'clean')}/events"
    ).select(
        *DELIVERY_KEY,
        "deliveries",
        F.col("processed_at").alias("first_processed_at"),
        "last_processed_at",
    )


DEDUPLICATE_EVENTS_SQL = """
SELECT event_name, event_time, distinct_id, insert_id, count(*) AS deliveries,
       min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at
FROM app_events GROUP BY ALL
"""
