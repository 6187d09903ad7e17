"""Flatten and profile event properties. Keys are free-form, and any app version may add, rename or retype them."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.events import has
from eventmill.functions.json_values import (
    as_map,
    has_value,
    is_object,
    json_type,
    unmarked,
)
from eventmill.functions.names import (
    property_column_name,
    property_column_name_sql,
    suffix_of,
    suffix_sql,
)
from eventmill.sources.landing import filter_latest_runs
from eventmill.sources.ndjson import (
    LATEST_VALID_LINES_SQL,
    VALID_LINES_SQL,
    valid_lines,
)
from eventmill.sources.tables import read_export_lines


def leaves() -> Column:
    """Flatten a parsed line's properties into an array of leaf ``(key, value)`` structs with dot-separated keys.

    If a dotted key and a nested key flatten to the same name, the least nested non-null value takes precedence.
    """

    def get_child_entries(parent: Column) -> Column:
        entries = F.map_entries(as_map(parent["value"]))
        return F.transform(
            entries,
            lambda child: child.withField(
                "key", F.concat_ws(".", parent["key"], child["key"])
            ),
        )

    def flatten_level(entries: Column, _: Column) -> Column:
        object_entries = F.filter(entries, lambda entry: is_object(entry["value"]))
        leaf_entries = F.filter(entries, lambda entry: ~is_object(entry["value"]))
        return F.concat(
            leaf_entries, F.flatten(F.transform(object_entries, get_child_entries))
        )

    def deduplicate_keys(entries: Column) -> Column:
        def get_first_non_null(key: Column) -> Column:
            non_null_entries = F.filter(
                entries, lambda entry: (entry["key"] == key) & has_value(entry["value"])
            )
            return F.struct(
                key.alias("key"), F.get(non_null_entries, 0)["value"].alias("value")
            )

        keys = F.array_distinct(entries["key"])
        return F.when(
            F.size(keys) < F.size(entries), F.transform(keys, get_first_non_null)
        ).otherwise(entries)

    # Upper bound on nesting depth: each level needs an opening brace beyond the two that every event has.
    max_depth = (
        F.octet_length("line_text")
        - F.octet_length(F.replace("line_text", F.lit("{")))
        - 2
    )
    top_level_entries = F.map_entries("properties").cast(
        "array<struct<key: string, value: variant>>"
    )
    flattened = F.aggregate(
        F.sequence(F.lit(1), max_depth),
        top_level_entries,
        flatten_level,
        deduplicate_keys,
    )
    return F.when(max_depth > 0, flattened).otherwise(top_level_entries)


def flatten_lines(lines: DataFrame) -> DataFrame:
    """Return one row per line and non-null leaf, with its dotted ``property`` name, JSON type and string value."""
    value = F.col("value")
    text = F.coalesce(
        F.array_join(value.try_cast("array<string>"), "|"), value.try_cast("string")
    )
    return (
        valid_lines(lines)
        .select("line_id", "event", leaves().alias("leaves"))
        .select("line_id", "event", F.inline_outer("leaves").alias("property", "value"))
        .filter(has_value(value))
        .select(
            "line_id",
            "event",
            "property",
            json_type(value).alias("json_type"),
            unmarked(text).alias("value_text"),
        )
    )


def flatten_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the properties of each day's latest export into rows, including nested and undeclared keys."""
    return flatten_lines(filter_latest_runs(read_export_lines(spark, data_dir)))


LEAVES_SQL = f"""
WITH RECURSIVE members(line_id, event, property, value) AS (
    SELECT line_id, event, m.key, m.value FROM ({LATEST_VALID_LINES_SQL}), json_each(properties) m
    UNION ALL
    SELECT line_id, event, property || '.' || m.key, m.value
    FROM (SELECT * FROM members WHERE json_type(value) = 'OBJECT') outer_level, json_each(outer_level.value) m
)
SELECT *, coalesce(json_type(value), 'NULL') AS kind FROM members WHERE kind <> 'OBJECT'
"""

_JSON_TYPE_SQL = """
CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
     ELSE lower(kind) END
"""

FLATTEN_PROPERTIES_SQL = f"""
SELECT line_id, event, property, {_JSON_TYPE_SQL} AS json_type,
       CASE WHEN kind <> 'ARRAY' THEN json_extract_string(value, '$')
            ELSE coalesce(list_aggregate(json_extract_string(value, '$[*]'), 'string_agg', '|'), '') END AS value_text
FROM ({LEAVES_SQL}) WHERE kind <> 'NULL'
"""


def property_names(lines: DataFrame) -> DataFrame:
    """Map each event's top-level keys to column names and flag name collisions within the event."""
    event, key = F.col("event"), F.col("property")
    return (
        valid_lines(lines)
        .select("event", F.explode(F.map_keys("properties")).alias("property"))
        .groupBy("event", "property")
        .count()
        .select(
            "event",
            "property",
            suffix_of(event).alias("suffix"),
            property_column_name(event, key).alias("column_name"),
            F.col("count").alias("line_count"),
        )
        .withColumn(
            "collides",
            F.count("*").over(Window.partitionBy("event", "column_name")) > 1,
        )
    )


def normalize_property_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column name for every event and property key across all exports, with collisions flagged."""
    return property_names(read_export_lines(spark, data_dir))


NORMALIZE_PROPERTY_NAMES_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY event, column_name) > 1 AS collides
FROM (SELECT event, property, {suffix_sql("event")} AS suffix, {property_column_name_sql("event", "property")} AS column_name,
             line_count
      FROM (SELECT event, property, count(*) AS line_count
            FROM (SELECT event, unnest(json_keys(properties)) AS property FROM ({VALID_LINES_SQL})) GROUP BY ALL))
"""


def schema_drift(lines: DataFrame) -> DataFrame:
    """Detect schema drift by comparing the date range of each top-level key and JSON type with that of its event."""
    # explode_outer keeps lines without usable properties, so they still count towards the event's date range.
    date_ranges = (
        valid_lines(lines)
        .select(
            "export_day",
            "event",
            F.explode_outer("properties").alias("property", "value"),
        )
        .groupBy("event", "property", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("line_count"),
            F.min("export_day").alias("first_day"),
            F.max("export_day").alias("last_day"),
            F.count_distinct("export_day").alias("days_seen"),
        )
    )
    event_window = Window.partitionBy("event")
    return date_ranges.withColumns(
        {
            "appeared": F.col("first_day") > F.min("first_day").over(event_window),
            "vanished": F.col("last_day") < F.max("last_day").over(event_window),
            "mixed": F.count("json_type").over(Window.partitionBy("event", "property"))
            > 1,
        }
    ).filter(has("json_type"))


def property_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when properties are added, removed or retyped, which affects tables whose schema is inferred per day."""
    return schema_drift(filter_latest_runs(read_export_lines(spark, data_dir)))


PROPERTY_SCHEMA_DRIFT_SQL = f"""
WITH lines AS ({LATEST_VALID_LINES_SQL}),
spans AS (
    SELECT event, property, {_JSON_TYPE_SQL} AS json_type, count(*) AS line_count, min(export_day) AS first_day,
           max(export_day) AS last_day, count(DISTINCT export_day) AS days_seen
    FROM (SELECT event, export_day, m.key AS property, m.type AS kind FROM lines, json_each(properties) m)
    WHERE kind <> 'NULL' GROUP BY ALL
)
SELECT spans.*, first_day > since AS appeared, last_day < until AS vanished,
       count(*) OVER (PARTITION BY event, property) > 1 AS mixed
FROM spans JOIN (SELECT event, min(export_day) AS since, max(export_day) AS until FROM lines GROUP BY ALL)
USING (event)
"""
