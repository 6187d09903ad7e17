"""Final steps of the feature job: encode raw values as label codes, indicators and elapsed hours."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import COMPLETION, EXPERIMENT, has, is_event_type
from eventmill.functions.clock import (
    HOUR_S,
    elapsed_sql,
    hours_between,
    parse_clock_text,
    parse_clock_text_sql,
    seconds_between,
)
from eventmill.functions.encoders import (
    STANDARD_PATHS,
    encode_arm,
    encode_arm_sql,
    or_no_path,
    path_indicators,
    path_indicators_sql,
    path_name,
    path_set,
    path_set_sql,
)
from eventmill.operators.copies import expand_duplicates
from eventmill.plans.features.conversations import EXPORTED_SQL, is_exported
from eventmill.plans.features.merge import merge_events, merged_events_sql
from eventmill.plans.features.timing import (
    TIME_SINCE_FIRST_START_SQL,
    time_since_first_start,
)
from eventmill.plans.schema.vocabulary import (
    COMPLETIONS_SQL,
    collect_paths,
    completed_paths,
)
from eventmill.scratch import materialize
from eventmill.sources.exports import LEADING_COLUMNS
from eventmill.sources.tables import read_app_events

_EVENT_KEY = ("insert_id", "distinct_id", "conversation_id")
_EVENT_KEY_SQL = ", ".join(_EVENT_KEY)


def _select_events_of_type(
    events: DataFrame, event_name: str, *columns: Column | str
) -> DataFrame:
    return events.filter(is_event_type(event_name)).select(*_EVENT_KEY, *columns)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the arm of each experiment assignment. Misspelled and unknown arms keep their raw value."""
    arm_code = encode_arm(F.col("ab_value")).alias("valueabonbvoi")
    return _select_events_of_type(
        read_app_events(spark, data_dir), EXPERIMENT, "ab_value", arm_code
    )


LABEL_ENCODE_SQL = f"""
SELECT {_EVENT_KEY_SQL}, ab_value, {encode_arm_sql("ab_value")} AS valueabonbvoi
FROM app_events WHERE event_name = '{EXPERIMENT}'
"""


def path_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw label with its indicator column name and occurrence count."""
    return (
        _select_events_of_type(
            read_app_events(spark, data_dir),
            COMPLETION,
            F.explode("paths_completed").alias("label"),
        )
        .filter(has("label"))
        .groupBy("label")
        .agg(path_name(F.col("label")).alias("path"), F.count("*").alias("uses"))
    )


PATH_COLUMN_NAMES_SQL = f"""
SELECT label, 'path_' || replace(lower(label), ' ', '_') AS path, count(*) AS uses
FROM (SELECT unnest(paths_completed) AS label FROM ({COMPLETIONS_SQL})) WHERE label IS NOT NULL GROUP BY label
"""


def paths_to_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completion's set of distinct paths as a ``|``-delimited string, or null if the list is null."""
    paths = F.array_join(path_set("paths_completed"), "|").alias("paths")
    return _select_events_of_type(read_app_events(spark, data_dir), COMPLETION, paths)


PATHS_TO_SET_SQL = f"""
SELECT {_EVENT_KEY_SQL}, array_to_string({path_set_sql("paths_completed")}, '|') AS paths FROM ({COMPLETIONS_SQL})
"""


def fill_missing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completion's paths, filling null lists with ``path_n``. Empty lists stay empty."""
    paths = F.array_join(completed_paths(), "|").alias("paths")
    return _select_events_of_type(
        read_app_events(spark, data_dir),
        COMPLETION,
        paths,
        (~has("paths_completed")).alias("filled_in"),
    )


FILL_MISSING_PATHS_SQL = f"""
SELECT {_EVENT_KEY_SQL}, array_to_string(paths, '|') AS paths, paths_completed IS NULL AS filled_in
FROM ({COMPLETIONS_SQL})
"""


def zero_fill_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute path indicators per event. Absent paths are 0, never null, even if the list is null or contains nulls."""
    events = read_app_events(spark, data_dir).withColumn(
        "paths", path_set("paths_completed")
    )
    return events.select(*_EVENT_KEY, "event_name", *path_indicators("paths"))


ZERO_FILL_INDICATORS_SQL = f"""
SELECT {_EVENT_KEY_SQL}, event_name, {path_indicators_sql("paths")}
FROM (SELECT *, coalesce({path_set_sql("paths_completed")}, []) AS paths FROM app_events)
"""


def _exported_paths(events: DataFrame) -> DataFrame:
    exported_df = merge_events(events).filter(is_exported())
    return exported_df.select(
        *LEADING_COLUMNS,
        or_no_path(path_set("pathscompletedconcom")).alias("paths"),
        "copies",
    )


_EXPORTED_PATHS_SQL = f"""
SELECT coalesce({path_set_sql("pathscompletedconcom")}, ['path_n']) AS paths
FROM ({merged_events_sql("app_events")}) WHERE {EXPORTED_SQL}
"""


def path_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per path after applying both export filters."""
    paths_df = _exported_paths(read_app_events(spark, data_dir)).withColumn(
        "path", F.explode("paths")
    )
    return paths_df.groupBy("path").agg(F.sum("copies").alias("row_count"))


PATH_VOCABULARY_SQL = f"""
SELECT path, count(*) AS row_count FROM (SELECT unnest(paths) AS path FROM ({_EXPORTED_PATHS_SQL})) GROUP BY path
"""


def with_indicators(events: DataFrame) -> DataFrame:
    """Merge events, apply both export filters and replace the path list with a 0/1 column per standard or observed path."""
    exported_df = materialize(_exported_paths(events))
    vocabulary = sorted(
        {
            *STANDARD_PATHS,
            *collect_paths(exported_df.select(F.explode("paths").alias("path"))),
        }
    )
    return expand_duplicates(exported_df).select(
        *LEADING_COLUMNS, *path_indicators("paths", vocabulary)
    )


def attach_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that pass both export filters, with an indicator for every standard or observed path."""
    return with_indicators(read_app_events(spark, data_dir))


def floor_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's clock skew (device minus provider) in seconds and in hours, floored as in the features."""
    device_time = parse_clock_text("local_time")
    return read_app_events(spark, data_dir).select(
        *_EVENT_KEY,
        seconds_between("event_time", device_time).alias("seconds_ahead"),
        hours_between("event_time", device_time).alias("hours_ahead"),
    )


FLOOR_HOURS_SQL = f"""
SELECT {_EVENT_KEY_SQL}, {elapsed_sql("event_time", "device_time")} AS seconds_ahead,
       {elapsed_sql("event_time", "device_time", HOUR_S)} AS hours_ahead
FROM (SELECT *, {parse_clock_text_sql("local_time")} AS device_time FROM app_events)
"""


def hours_since_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute whole hours from the user's first start to each start event; negative if the device clock was set back."""
    return time_since_first_start(read_app_events(spark, data_dir))


HOURS_SINCE_START_SQL = TIME_SINCE_FIRST_START_SQL
