"""Upsert overlapping downloads into a single event table and detect changes between reruns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from eventmill.events import has
from eventmill.functions.clock import from_epoch_seconds
from eventmill.functions.json_values import (
    as_text,
    stored_property,
    text_sql,
    restore_numbers,
)
from eventmill.scratch import materialize, create_scratch_folder
from eventmill.sources.landing import first_and_latest_runs, in_runs
from eventmill.sources.ndjson import (
    IDENTITY,
    IDENTITY_COLUMNS_SQL,
    IDENTITY_PROPERTIES,
    VALID_LINES_SQL,
    identity_columns,
    pruned_properties_schema,
    parse_lines,
    valid_lines,
)
from eventmill.sources.tables import read_export_lines
from eventmill.sources.versioned import PartitionedTable


def parse_for_storage(lines: DataFrame) -> DataFrame:
    """Parse raw lines, adding the identity columns, ``properties`` as a single VARIANT, and ``event_day``.

    ``event_day`` is derived from the identity columns, so all duplicates of an event fall in the same partition.
    """
    parsed = parse_lines(lines, VariantType())
    properties = restore_numbers(F.col("properties"), F.col("line_text")).alias(
        "properties"
    )
    events = parsed.select(
        *lines.columns, "valid", *identity_columns(stored_property), properties
    )
    return events.withColumn("event_day", from_epoch_seconds("epoch_s").cast("date"))


def prune_to_incoming_days(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter existing events to the days that could hold duplicates of incoming ones, pruning other partitions."""
    day = F.coalesce(F.col("event_day").cast("string"), F.lit("unknown"))
    return existing.filter(
        day.isin([row[0] for row in incoming.select(day).distinct().collect()])
    )


def open_event_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a handle to the event table at ``path``, which need not exist yet."""
    return PartitionedTable(spark, path, "event_day")


def merge_lines(table: PartitionedTable, lines: DataFrame) -> None:
    """Upsert the events in ``lines`` into the table, rewriting only the affected day partitions.

    Each event keeps the line with the highest run id and line id, so merge order and batching do not matter.
    """
    merge_keys = ["event_day", *IDENTITY]
    lineage_columns = [
        "export_day AS day",
        "run_id AS first_run_id",
        "run_id AS last_run_id",
        "line_id",
    ]
    candidates = (
        parse_for_storage(lines)
        .filter("valid")
        .selectExpr(*merge_keys, *lineage_columns, "properties")
    )
    if versions := table.versions():
        incoming = materialize(candidates)
        candidates = incoming.unionByName(
            prune_to_incoming_days(table.read(), incoming)
        )
    order_columns = ["last_run_id", "line_id"]
    merged = candidates.groupBy(*merge_keys).agg(
        F.min("first_run_id").alias("first_run_id"),
        F.max_by(
            F.struct(*order_columns, "day", "properties"), F.struct(*order_columns)
        ).alias("latest"),
    )
    table.commit(
        merged.select(*merge_keys, "first_run_id", "latest.*"),
        max(versions, default=-1) + 1,
    )


def upsert_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's first download, upsert all reruns, and return the resulting event table."""
    lines = read_export_lines(spark, data_dir)
    in_first_run = in_runs(first_and_latest_runs(lines)[0])
    table = open_event_table(spark, create_scratch_folder(spark, "events"))
    merge_lines(table, lines.filter(in_first_run))
    merge_lines(table, lines.filter(~in_first_run))
    city = as_text(stored_property("$city"))
    return table.read().select(
        *IDENTITY, "day", city.alias("city"), "first_run_id", "last_run_id"
    )


UPSERT_EVENT_TABLE_SQL = f"""
SELECT event, epoch_s, distinct_id, insert_id, last(export_day ORDER BY run_id, line_id) AS day,
       last(city ORDER BY run_id, line_id) AS city, min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM (SELECT {IDENTITY_COLUMNS_SQL}, {text_sql("$city")} AS city, export_day, run_id, line_id
      FROM ({VALID_LINES_SQL}))
GROUP BY event, epoch_s, distinct_id, insert_id
"""


def compare_runs(lines: DataFrame) -> DataFrame:
    """Return the events ``added``, ``removed`` or ``changed`` between each day's first and latest run.

    Lines are compared by their SHA-256 digest to avoid shuffling the full text.
    """
    first_runs, latest_runs = first_and_latest_runs(lines)
    parsed = valid_lines(
        lines.filter(in_runs(first_runs ^ latest_runs)),
        pruned_properties_schema(*IDENTITY_PROPERTIES),
    )
    in_first_run = in_runs(first_runs)
    hashed_line = F.struct("line_id", F.unhex(F.sha2("line_text", 256)).alias("digest"))
    change_type = (
        F.when(~has("before"), "added")
        .when(~has("after"), "removed")
        .when(F.col("before.digest") != F.col("after.digest"), "changed")
    )
    return (
        parsed.select(
            F.col("export_day").alias("day"),
            *identity_columns(),
            F.when(in_first_run, hashed_line).alias("before"),
            F.when(~in_first_run, hashed_line).alias("after"),
        )
        .groupBy("day", *IDENTITY)
        .agg(F.min("before").alias("before"), F.min("after").alias("after"))
        .select("day", *IDENTITY, change_type.alias("change"))
        .filter(has("change"))
    )


def rerun_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that differ between each day's first and latest download."""
    return compare_runs(read_export_lines(spark, data_dir))


RERUN_CHANGES_SQL = f"""
WITH lines AS (
    SELECT export_day AS day, {IDENTITY_COLUMNS_SQL}, line_id, line_text, run_id, first_run, last_run
    FROM ({VALID_LINES_SQL})
    JOIN (SELECT export_day, min(run_id) AS first_run, max(run_id) AS last_run FROM export_lines GROUP BY ALL)
    USING (export_day)
), compared AS (
    SELECT day, event, epoch_s, distinct_id, insert_id,
           arg_min(line_text, line_id) FILTER (run_id = first_run) AS first_text,
           arg_min(line_text, line_id) FILTER (run_id = last_run) AS last_text
    FROM lines GROUP BY ALL
)
SELECT * EXCLUDE (first_text, last_text),
       CASE WHEN first_text IS NULL THEN 'added' WHEN last_text IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM compared WHERE first_text IS DISTINCT FROM last_text
"""
