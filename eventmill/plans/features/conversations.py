"""Conversation features for the exports: one row per combination of first start and started conversation.

Events are not deduplicated here, so duplicate events produce duplicate rows. See ``deduplicated`` for the
variant with exactly one row per conversation.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.events import EVENT_TYPES, START, has
from eventmill.functions.clock import (
    HOUR_S,
    elapsed_sql,
    hours_between,
    parse_clock_text,
    parse_clock_text_sql,
)
from eventmill.functions.encoders import (
    STANDARD_PATHS,
    encode_arm,
    encode_arm_sql,
    or_no_path,
    path_indicators,
    path_indicators_sql,
    path_set,
    path_set_sql,
)
from eventmill.functions.json_values import as_text, integer_sql, text_sql
from eventmill.plans.audits.extracts import required_keys_bitmask
from eventmill.plans.features.merge import (
    flatten_merged,
    count_events,
    merge_event_structs,
    merged_events_sql,
)
from eventmill.plans.features.timing import gap_sql, start_gaps
from eventmill.plans.ingest.declared import (
    DECLARED_PROPERTIES,
    declared_columns,
    properties_schema_for,
)
from eventmill.sources.exports import LEADING_COLUMNS, TRAILING_COLUMNS
from eventmill.sources.ndjson import parse_lines

EXCLUDED_FREQUENCY = "monthly"

# Event columns used to compute the features.
FEATURE_INPUTS = (
    "distinct_id",
    "conversation_id",
    "app_version",
    "conversation_started_at",
    "local_time",
    "ab_value",
    "frequency",
    "conversation_index",
    "paths_completed",
)


def parse_feature_events(lines: DataFrame) -> DataFrame:
    """Parse lines of the five event types, selecting only the columns that the features need.

    Invalid lines are kept with ``valid`` false and their ``line_text``, so the same pass also feeds the quarantine.
    """
    parsed = parse_lines(lines, properties_schema_for(FEATURE_INPUTS))
    return parsed.filter(F.col("event").isin(*EVENT_TYPES) | ~F.col("valid")).select(
        "export_day",
        "run_id",
        "valid",
        F.when(~F.col("valid"), F.col("line_text")).alias("line_text"),
        F.col("event").alias("event_name"),
        *declared_columns(FEATURE_INPUTS),
        required_keys_bitmask().alias("required_keys"),
    )


def feature_events_sql(valid_lines_sql: str) -> str:
    """Return the DuckDB SQL equivalent of ``parse_feature_events`` over the query ``valid_lines_sql``."""
    inputs = {name: DECLARED_PROPERTIES[name] for name in FEATURE_INPUTS}
    text_columns = [
        f"{text_sql(key)} AS {name}"
        for name, (key, parser) in inputs.items()
        if parser is as_text
    ]
    return f"""
    SELECT export_day, event AS event_name, {", ".join(text_columns)},
           {integer_sql("Conversation Index")} AS conversation_index,
           CASE WHEN json_type(properties, '/Paths Completed') = 'ARRAY' THEN
               [json_extract_string(label, '$') FOR label IN json_extract(properties, '$."Paths Completed"[*]')
                IF json_type(label) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')]
           END AS paths_completed
    FROM ({valid_lines_sql}) WHERE event IN {EVENT_TYPES}
    """


def has_both_times() -> Column:
    """Return a predicate for merged rows where both timestamp strings are non-null, even if unparsable."""
    return has("conversationstartedatconsta", "datelocaltimecomfirsta")


def is_not_monthly() -> Column:
    """Return a predicate for merged rows with no subscription or a plan that is not exactly ``monthly``."""
    return ~F.col("frequencysubcon").eqNullSafe(EXCLUDED_FREQUENCY)


def is_exported() -> Column:
    """Return a predicate for merged rows to include in the feature table."""
    return has_both_times() & is_not_monthly()


EXPORTED_SQL = f"""
conversationstartedatconsta IS NOT NULL AND datelocaltimecomfirsta IS NOT NULL
AND frequencysubcon IS DISTINCT FROM '{EXCLUDED_FREQUENCY}'
"""


def encode_values(merged: DataFrame) -> DataFrame:
    """Parse both timestamp strings, encode the experiment arm and add ``hours_since_start``."""
    return merged.withColumns(
        {
            "conversationstartedatconsta": parse_clock_text(
                "conversationstartedatconsta"
            ),
            "datelocaltimecomfirsta": parse_clock_text("datelocaltimecomfirsta"),
            "valueabonbvoi": encode_arm(F.col("valueabonbvoi")),
        }
    ).withColumn(
        "hours_since_start",
        hours_between("datelocaltimecomfirsta", "conversationstartedatconsta"),
    )


def conversation_gaps(event_counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute each conversation's ``gap`` since the previous start from the output of ``count_events``.

    A conversation started twice has two gaps, and each start is joined to both.
    """
    starts = event_counts.filter(has("start")).select(
        *scope,
        "distinct_id",
        F.col("conversationid").alias("conversation_id"),
        parse_clock_text("start.conversationstartedatconsta").alias("started_at"),
        "start.copies",
    )
    return start_gaps(
        starts, [*scope, "distinct_id", "conversation_id"], scope, F.col("copies")
    ).select(
        *scope,
        "distinct_id",
        F.col("conversation_id").alias("conversationid"),
        F.struct("hours_since_last", "copies").alias("gap"),
    )


def conversation_features(events: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build feature rows with a ``copies`` count and a ``paths`` array that is not yet expanded into indicators.

    The target and the gaps are computed from all starts, so a filtered-out conversation still counts toward its
    user's total and the next conversation's gap.
    """
    event_counts = count_events(events, scope)
    has_time = F.when(has("start"), has("start.conversationstartedatconsta")).otherwise(
        ~has("first_start") | has("first_start.datelocaltimecomfirsta")
    )
    return (
        flatten_merged(
            merge_event_structs(
                event_counts,
                scope,
                wanted=has_time,
                gaps=conversation_gaps(event_counts, scope),
            )
        )
        .filter(is_not_monthly())
        .transform(encode_values)
        .withColumn("paths", or_no_path(path_set("pathscompletedconcom")))
        .drop("pathscompletedconcom")
    )


def apply_export_layout(
    features: DataFrame, paths: Iterable[str] = STANDARD_PATHS
) -> DataFrame:
    """Select the export columns in order, with one indicator per path and ``day`` last if present."""
    day_columns = ["day"] if "day" in features.columns else []
    return features.select(
        *LEADING_COLUMNS,
        *path_indicators("paths", sorted(set(paths))),
        *TRAILING_COLUMNS,
        *day_columns,
    )


def export_layout_sql(relation: str, extra_columns: Sequence[str] = ()) -> str:
    """Return DuckDB SQL for the export filters, ``encode_values`` and ``apply_export_layout`` over ``relation``."""
    return f"""
    SELECT distinct_id, conversationid, app_versionconsta, conversationindexconsta,
           started_at AS conversationstartedatconsta, {encode_arm_sql("valueabonbvoi")} AS valueabonbvoi,
           first_start_at AS datelocaltimecomfirsta, frequencysubcon, {path_indicators_sql("paths")},
           {elapsed_sql("first_start_at", "started_at", HOUR_S)} AS hours_since_start,
           {", ".join(["num_convo", "hours_since_last", *extra_columns])}
    FROM (SELECT *, {parse_clock_text_sql("conversationstartedatconsta")} AS started_at,
                 {parse_clock_text_sql("datelocaltimecomfirsta")} AS first_start_at,
                 coalesce({path_set_sql("pathscompletedconcom")}, ['path_n']) AS paths
          FROM {relation} WHERE {EXPORTED_SQL})
    """


def conversation_features_sql(
    events: str, scope: Sequence[str] = (), with_paths: bool = False
) -> str:
    """Return DuckDB SQL that builds the export rows from the query ``events``."""
    user_keys = [*scope, "distinct_id"]
    return f"""
    WITH events AS MATERIALIZED (
        SELECT *, export_day AS day FROM ({events})
    ), starts AS (
        SELECT *, {parse_clock_text_sql("conversation_started_at")} AS started_at
        FROM events WHERE event_name = '{START}'
    ), gaps AS (
        SELECT *, {gap_sql(scope)} AS hours_since_last,
               CASE WHEN distinct_id IS NOT NULL
                    THEN count(DISTINCT conversation_id) OVER (PARTITION BY {", ".join(user_keys)}) END AS num_convo
        FROM starts
    ), merged AS (
        SELECT m.*, g.num_convo, g.hours_since_last
        FROM ({merged_events_sql("events", scope)}) m
        JOIN gaps g ON {" AND ".join(f"m.{key} IS NOT DISTINCT FROM g.{key}" for key in user_keys)}
                   AND m.conversationid IS NOT DISTINCT FROM g.conversation_id
    )
    {export_layout_sql("merged", [*scope, "paths"] if with_paths else scope)}
    """
