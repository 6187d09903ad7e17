"""Parse raw lines into the event history schema, so that every report can also run on newly landed days."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmill.functions.clock import from_epoch_millis, from_epoch_seconds
from eventmill.functions.json_values import (
    as_boolean,
    as_integer,
    as_text,
    as_text_list,
    property_of,
)
from eventmill.sources.landing import filter_latest_runs
from eventmill.sources.ndjson import pruned_properties_schema, valid_lines
from eventmill.sources.tables import read_export_lines


class Property(NamedTuple):
    """A property key and the function that converts its JSON value to a typed column."""

    key: str
    read: Callable[[Column], Column] = as_text


# Event history columns that each map to a single property.
DECLARED_PROPERTIES = {
    "insert_id": Property("$insert_id"),
    "distinct_id": Property("distinct_id"),
    "event_time": Property("time", lambda value: from_epoch_seconds(as_integer(value))),
    "processed_at": Property(
        "mp_processing_time_ms", lambda value: from_epoch_millis(as_integer(value))
    ),
    "local_time": Property("Date: Local Time"),
    "app_version": Property("$app_version"),
    "country_code": Property("mp_country_code"),
    "device_id": Property("$device_id"),
    "conversation_id": Property("Conversation ID"),
    "conversation_index": Property("Conversation Index", as_integer),
    "conversation_started_at": Property("Conversation Started at"),
    "ab_value": Property("Value"),
    "paths_completed": Property("Paths Completed", as_text_list),
    "units_shown": Property("Units Shown", as_text_list),
    "last_unit": Property("Last Unit"),
    "duration_s": Property("Duration (s)", as_integer),
    "emotion_before": Property("Emotion Before"),
    "emotion_before_scaled": Property("Emotion Before Scaled", as_integer),
    "emotion_after": Property("Emotion After"),
    "emotion_after_scaled": Property("Emotion After Scaled", as_integer),
    "frequency": Property("Frequency"),
    "price": Property("Price"),
    "currency": Property("Currency"),
    "subscription_origin": Property("Subscription Origin"),
}

# Fields of the event history's ``device`` struct.
DEVICE_PROPERTIES = {
    "model": Property("$model"),
    "os_version": Property("$os_version"),
    "screen_height": Property("$screen_height", as_integer),
    "screen_width": Property("$screen_width", as_integer),
    "wifi": Property("$wifi", as_boolean),
}

_PROPERTIES = {**DECLARED_PROPERTIES, **DEVICE_PROPERTIES}


def properties_schema_for(columns: Iterable[str]) -> StructType:
    """Return the pruned properties schema needed to parse the given declared columns."""
    return pruned_properties_schema(*(_PROPERTIES[column].key for column in columns))


def declared_columns(columns: Iterable[str]) -> list[Column]:
    """Return expressions that extract the given declared columns from lines parsed with ``properties_schema_for``."""
    return [
        _PROPERTIES[column].read(property_of(_PROPERTIES[column].key)).alias(column)
        for column in columns
    ]


def to_event_history(lines: DataFrame) -> DataFrame:
    """Convert valid lines to the event history schema. Values of the wrong type become null."""
    return valid_lines(lines, properties_schema_for(_PROPERTIES)).select(
        "export_day",
        F.col("event").alias("event_name"),
        *declared_columns(DECLARED_PROPERTIES),
        F.struct(*declared_columns(DEVICE_PROPERTIES)).alias("device"),
    )


def parse_declared_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each day's latest download into typed rows, ready to be appended to the event history."""
    return to_event_history(filter_latest_runs(read_export_lines(spark, data_dir)))
