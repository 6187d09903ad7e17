"""Fetch events from the provider, as a DataFrame or into the landing area."""

import urllib.parse
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import EVENT_TYPES
from eventmill.functions.json_values import (
    as_integer,
    as_text,
    integer_sql,
    property_of,
    text_sql,
)
from eventmill.plans.ingest.staging import land_latest_lines
from eventmill.sources import files
from eventmill.sources.export_api import FileTransport, Transport, fetch_lines
from eventmill.sources.landing import Run, latest_runs, stage_lines
from eventmill.sources.ndjson import LATEST_VALID_LINES_SQL, valid_lines


def fetch_events(
    spark: SparkSession,
    transport: Transport,
    credential: str,
    from_date: date,
    to_date: date,
    event_types: Iterable[str] = EVENT_TYPES,
) -> DataFrame:
    """Fetch the provider's events for a date range, returning ``day``, ``event`` and all ``properties``."""
    lines = fetch_lines(spark, transport, credential, from_date, to_date, event_types)
    return valid_lines(lines).select(
        F.col("export_day").alias("day"), "event", "properties"
    )


def download_run(
    spark: SparkSession,
    transport: Transport,
    credential: str,
    run: Run,
    landing_dir: str,
) -> None:
    """Fetch the five event types for the run's day and stage the raw lines alongside that day's earlier runs."""
    lines = fetch_lines(
        spark, transport, credential, run.export_day, run.export_day, EVENT_TYPES
    )
    stage_lines(
        lines.withColumn("run_id", F.lit(run.run_id)), landing_dir, compressed=True
    )


def replay_transport(spark: SparkSession, landing_dir: str) -> FileTransport:
    """Create a file-backed transport that simulates the export API by serving each day's latest landed run."""
    landing_uri = urllib.parse.quote(files.qualify_path(spark, landing_dir), safe=":/")
    return FileTransport(
        {
            day: run.folder(landing_uri)
            for day, run in latest_runs(spark, landing_dir).items()
        }
    )


def export_api_source(
    spark: SparkSession,
    data_dir: str,
    from_date: date = date(2024, 2, 26),
    to_date: date = date(2024, 3, 10),
) -> DataFrame:
    """Fetch the five event types for a date range through the export source, using replayed downloads."""
    transport = replay_transport(spark, land_latest_lines(spark, data_dir).landing)
    return fetch_events(spark, transport, "replay", from_date, to_date).select(
        "day",
        "event",
        as_text(property_of("distinct_id")).alias("distinct_id"),
        as_text(property_of("$insert_id")).alias("insert_id"),
        as_text(property_of("Conversation ID")).alias("conversationid"),
        as_integer(property_of("time")).alias("epoch_s"),
    )


EXPORT_API_SOURCE_SQL = f"""
SELECT export_day AS day, event, {text_sql("distinct_id")} AS distinct_id, {text_sql("$insert_id")} AS insert_id,
       {text_sql("Conversation ID")} AS conversationid, {integer_sql("time")} AS epoch_s
FROM ({LATEST_VALID_LINES_SQL})
WHERE export_day BETWEEN DATE '2024-02-26' AND DATE '2024-03-10' AND event IN {EVENT_TYPES}
"""
