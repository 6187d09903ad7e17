"""Initial steps of the feature job: split events by type and namespace their columns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.events import (
    COMPLETION,
    EVENT_TYPES,
    EXPERIMENT,
    START,
    SUBSCRIPTION,
    is_event_type,
)
from eventmill.functions.names import (
    property_column_name,
    property_column_name_sql,
    export_name,
    suffix_of,
    suffix_sql,
)
from eventmill.plans.features.conversations import (
    feature_events_sql,
    parse_feature_events,
)
from eventmill.plans.ingest.declared import DECLARED_PROPERTIES
from eventmill.sources.landing import filter_latest_runs
from eventmill.sources.ndjson import LATEST_VALID_LINES_SQL
from eventmill.sources.tables import read_app_events, read_export_lines

# History columns populated by every event, followed by those specific to an event type.
_COMMON_COLUMNS = (
    "distinct_id",
    "conversation_id",
    "insert_id",
    "event_time",
    "local_time",
    "app_version",
)
_EVENT_SPECIFIC_COLUMNS = {
    START: ("conversation_index", "conversation_started_at"),
    COMPLETION: (
        "conversation_index",
        "conversation_started_at",
        "paths_completed",
        "last_unit",
        "duration_s",
    ),
    EXPERIMENT: ("ab_value",),
    SUBSCRIPTION: ("frequency", "price", "currency", "subscription_origin"),
}


def filter_event_type(
    spark: SparkSession, data_dir: str, event: str = START
) -> DataFrame:
    """Select events of one type and the columns it populates. The event name must match exactly."""
    return (
        read_app_events(spark, data_dir)
        .filter(is_event_type(event))
        .select(*_COMMON_COLUMNS, *_EVENT_SPECIFIC_COLUMNS.get(event, ()))
    )


FILTER_EVENT_TYPE_SQL = f"""
SELECT {", ".join(_COMMON_COLUMNS + _EVENT_SPECIFIC_COLUMNS[START])} FROM app_events WHERE event_name = '{START}'
"""


def event_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event name with its column suffix and event count, flagging suffix collisions."""
    return (
        read_app_events(spark, data_dir)
        .groupBy("event_name")
        .agg(
            suffix_of(F.col("event_name")).alias("suffix"),
            F.count("*").alias("event_count"),
        )
        .withColumn("is_shared", F.count("*").over(Window.partitionBy("suffix")) > 1)
    )


EVENT_SUFFIX_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY suffix) > 1 AS is_shared
FROM (SELECT event_name, {suffix_sql("event_name")} AS suffix, count(*) AS event_count FROM app_events GROUP BY ALL)
"""


def tag_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event in ``EVENT_TYPES`` with its ``tag`` (the event name) and the name of its type's tag column."""
    event_name = F.col("event_name")
    return (
        read_app_events(spark, data_dir)
        .filter(is_event_type(*EVENT_TYPES))
        .select(
            "insert_id",
            "distinct_id",
            property_column_name(event_name, F.lit("event")).alias("tag_column"),
            event_name.alias("tag"),
        )
    )


TAG_EVENT_SQL = f"""
SELECT insert_id, distinct_id, {property_column_name_sql("event_name", "'event'")} AS tag_column, event_name AS tag
FROM app_events WHERE event_name IN {EVENT_TYPES}
"""


def with_export_names(df: DataFrame, event: str) -> DataFrame:
    """Rename one event type's declared columns using their property keys and the event suffix."""
    return df.toDF(
        *(export_name(event, DECLARED_PROPERTIES[name].key) for name in df.columns)
    )


def namespace_columns(
    spark: SparkSession, data_dir: str, event: str = START
) -> DataFrame:
    """Return events of one type with export column names. Only the two join keys are shared with other types."""
    return with_export_names(filter_event_type(spark, data_dir, event), event)


NAMESPACE_COLUMNS_SQL = f"""
SELECT * FROM ({FILTER_EVENT_TYPE_SQL}) AS starts(
    distinct_id, conversationid, insert_idconsta, timeconsta, datelocaltimeconsta, app_versionconsta,
    conversationindexconsta, conversationstartedatconsta
)
"""


def select_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine properties the feature job uses from each downloaded event, with paths ``|``-delimited."""
    return (
        parse_feature_events(filter_latest_runs(read_export_lines(spark, data_dir)))
        .filter("valid")
        .drop("run_id", "valid", "line_text", "required_keys")
        .withColumn("paths_completed", F.array_join("paths_completed", "|"))
    )


SELECT_FEATURE_COLUMNS_SQL = f"""
SELECT * REPLACE (array_to_string(paths_completed, '|') AS paths_completed)
FROM ({feature_events_sql(LATEST_VALID_LINES_SQL)})
"""
