"""Build one wide, typed table per event type, with a column for every property found in the data."""

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.events import EVENT_TYPES, has
from eventmill.functions.json_values import as_integer, as_text, json_type, unmarked
from eventmill.functions.names import (
    property_column_name,
    property_column_name_sql,
    event_suffix,
)
from eventmill.parallel import run_concurrently
from eventmill.plans.schema.properties import LEAVES_SQL, leaves
from eventmill.scratch import materialize, create_scratch_folder
from eventmill.sources.landing import filter_latest_runs
from eventmill.sources.ndjson import (
    LATEST_VALID_LINES_SQL,
    with_pushdown_barrier,
    parse_event_lines,
    valid_lines,
)
from eventmill.sources.tables import read_export_lines, replace_table

log = logging.getLogger(__name__)


class EventTables(NamedTuple):
    """Result of ``split_events``: the column report, folders of written tables, and reasons for rejected tables."""

    columns: DataFrame
    folders: dict[str, str]
    refused: dict[str, str]


def discover_columns(lines: DataFrame) -> DataFrame:
    """Return the column name, narrowest inferred type and non-null count for each event type and leaf property.

    A synthetic ``event`` property holds the event name. An integer property with any value exceeding 64 bits is
    typed as a string to avoid losing precision.
    """
    value, kind = F.col("value"), F.col("kind")
    event_entry = F.struct(
        F.lit("event").alias("key"), F.col("event").cast("variant").alias("value")
    )
    entries = F.array_append(
        F.filter(leaves(), lambda leaf: leaf["key"] != "event"), event_entry
    )
    integer_kind = F.when(as_integer(value).isNotNull(), "integer").when(
        as_text(value).rlike(r"^-?\d+$"), "long integer"
    )
    data_type = (
        F.when(F.bool_and(kind == "integer"), "bigint")
        .when(
            F.bool_and(kind.isin("integer", "long integer", "number"))
            & F.bool_or(kind == "number"),
            "double",
        )
        .when(F.bool_and(kind == "boolean"), "boolean")
        .when(F.bool_and(kind == "array"), "array<string>")
        .otherwise("string")
    )
    event_row_count = F.when(F.col("property") == "event", F.col("filled"))
    return (
        valid_lines(lines)
        .filter(F.col("event").isin(*EVENT_TYPES))
        .select("event", entries.alias("leaves"))
        .select("event", F.inline_outer("leaves").alias("property", "value"))
        .withColumn("kind", json_type(value))
        .withColumn("kind", F.coalesce(F.when(kind == "number", integer_kind), kind))
        .groupBy("event", "property")
        .agg(data_type.alias("data_type"), F.count_if(has("kind")).alias("filled"))
        .select(
            "event",
            "property",
            property_column_name(F.col("event"), F.col("property")).alias(
                "column_name"
            ),
            "data_type",
            F.max(event_row_count).over(Window.partitionBy("event")).alias("row_count"),
            "filled",
        )
    )


def get_event_columns(discovered_columns: Sequence[Row], event: str) -> list[Row]:
    """Return the schema of one event's table from the collected rows of ``discover_columns``."""
    return sorted(column for column in discovered_columns if column.event == event)


def with_leaves(lines: DataFrame, event: str | Collection[str]) -> DataFrame:
    """Parse the valid lines of one or more event types and add a ``leaves`` map of their flattened properties."""
    return parse_event_lines(lines, event).withColumn(
        "leaves", with_pushdown_barrier(F.map_from_entries(leaves()))
    )


def typed_columns(columns: Sequence[Row]) -> dict[str, Column]:
    """Map each column name from ``get_event_columns`` to a typed expression over the output of ``with_leaves``."""

    def cast_property(key: str, data_type: str) -> Column:
        value = F.col("leaves")[key]
        if key == "event":
            return F.col("event")
        if data_type == "array<string>":
            return F.transform(value.try_cast(data_type), unmarked)
        return unmarked(value.try_cast("string")).try_cast(data_type)

    return {
        column.column_name: cast_property(column.property, column.data_type)
        for column in columns
    }


def describe_name_collisions(columns: Sequence[Row]) -> str:
    """Describe the property keys that map to the same column name, or return an empty string if there are none."""
    keys_by_name = defaultdict(list)
    for column in columns:
        keys_by_name[column.column_name].append(repr(column.property))
    return "; ".join(
        f"{' and '.join(keys)} would share {name}"
        for name, keys in keys_by_name.items()
        if len(keys) > 1
    )


def split_events(lines: DataFrame, output_dir: str) -> EventTables:
    """Write each event type's wide table to ``<output_dir>/<suffix>``.

    A table is rejected if two keys map to the same column name, since choosing either key would lose data.
    """
    result = EventTables(materialize(discover_columns(lines)), {}, {})
    discovered_columns = result.columns.collect()

    def write_event_table(event: str) -> None:
        columns = get_event_columns(discovered_columns, event)
        if collisions := describe_name_collisions(columns):
            log.error("Not writing the table of %r: %s", event, collisions)
            result.refused[event] = collisions
        elif columns:
            result.folders[event] = f"{output_dir}/{event_suffix(event)}"
            select_exprs = [
                expr.alias(name) for name, expr in typed_columns(columns).items()
            ]
            replace_table(
                with_leaves(lines, event).select(select_exprs), result.folders[event]
            )

    run_concurrently(
        lines.sparkSession, [partial(write_event_table, event) for event in EVENT_TYPES]
    )
    return result


def split_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each day's latest export into the five wide event tables and return the column report."""
    lines = filter_latest_runs(read_export_lines(spark, data_dir))
    return split_events(lines, create_scratch_folder(spark, "event-tables")).columns


SPLIT_EVENT_TABLES_SQL = f"""
WITH line_counts AS (
    SELECT event, count(*) AS row_count FROM ({LATEST_VALID_LINES_SQL}) WHERE event IN {EVENT_TYPES} GROUP BY ALL
), found AS (
    SELECT event, property, count(kind) AS filled,
           CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
                WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and(kind = 'ARRAY') THEN 'array<string>' ELSE 'string' END AS data_type
    FROM (SELECT event, property, nullif(kind, 'NULL') AS kind FROM ({LEAVES_SQL}) WHERE property <> 'event')
    GROUP BY event, property
    UNION ALL
    SELECT event, 'event', row_count, 'string' FROM line_counts
)
SELECT event, property, {property_column_name_sql("event", "property")} AS column_name, data_type, row_count, filled
FROM found JOIN line_counts USING (event)
"""
