"""Merge the five event types into a wide table with all their properties, not just those in the feature export."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.errors import JobError
from eventmill.events import FIRST_START
from eventmill.functions.names import SHARED_COLUMNS, quoted
from eventmill.plans.features.merge import EVENT_STRUCT_COLUMNS, merge_event_structs
from eventmill.plans.schema.event_tables import (
    get_event_columns,
    discover_columns,
    describe_name_collisions,
    typed_columns,
    with_leaves,
)
from eventmill.scratch import materialize, create_scratch_folder
from eventmill.sources.landing import filter_latest_runs
from eventmill.sources.tables import read_export_lines, replace_table

# Default report columns, mapped to their source columns in the merged table.
REPORT_COLUMNS = {
    "insert_idcomfirsta": "insert_idcomfirsta",
    "citycomfirsta": "citycomfirsta",
    "insert_idconsta": "insert_idconsta",
    "reminder_hour": "reminder.slot.hourconsta",
    "insert_idconcom": "insert_idconcom",
    "duration_s": "duration(s)concom",
    "emotionbeforescaledconcom": "emotionbeforescaledconcom",
    "emotionafterscaledconcom": "emotionafterscaledconcom",
    "practicetipconcom": "practicetipconcom",
    "insert_idabonbvoi": "insert_idabonbvoi",
    "valueabonbvoi": "valueabonbvoi",
    "insert_idsubcon": "insert_idsubcon",
    "frequencysubcon": "frequencysubcon",
    "pricesubcon": "pricesubcon",
    "currencysubcon": "currencysubcon",
}


class AmbiguousColumns(JobError):
    """Raised when two property keys of one event type map to the same column name."""


def merge_all_properties(lines: DataFrame) -> DataFrame:
    """Join each first start to the user's starts and their outcomes per ``day``, with one column per property.

    As in the feature merge, joins are null-safe and duplicate keys fan out. First starts without a start are kept.
    """
    discovered_columns = discover_columns(lines).collect()
    key_exprs = {name: [] for name in SHARED_COLUMNS}
    event_structs = []
    struct_fields = {}
    for event, struct_name in EVENT_STRUCT_COLUMNS.items():
        columns = get_event_columns(discovered_columns, event)
        if collisions := describe_name_collisions(columns):
            raise AmbiguousColumns(f"In {event!r}, {collisions}.")
        values = typed_columns(columns)
        join_keys = {
            name: values.pop(name, F.lit(None)).cast("string")
            for name in SHARED_COLUMNS
        }
        if event == FIRST_START:
            join_keys["conversationid"] = F.lit(None).cast("string")
        # line_id distinguishes duplicate events, so heavily duplicated ones can be distributed across tasks.
        event_struct = F.struct(
            F.col("line_id"), *(value.alias(name) for name, value in values.items())
        )
        matches_event = F.col("event") == event
        event_structs.append(F.when(matches_event, event_struct).alias(struct_name))
        for name, key in join_keys.items():
            key_exprs[name].append(F.when(matches_event, key))
        struct_fields[struct_name] = list(values)
    # Parse all five event types in a single scan, each with its own schema.
    key_columns = [F.coalesce(*exprs).alias(name) for name, exprs in key_exprs.items()]
    typed_events = materialize(
        with_leaves(lines, EVENT_STRUCT_COLUMNS).select(
            F.col("export_day").alias("day"), *key_columns, *event_structs
        )
    )
    merged = merge_event_structs(typed_events, scope=["day"], keep_unstarted=True)
    flat_columns = [
        F.col(struct_name)[name].alias(name)
        for struct_name, fields in struct_fields.items()
        for name in fields
    ]
    return merged.select("day", *SHARED_COLUMNS, *flat_columns)


def select_report_columns(
    merged: DataFrame, report_columns: Mapping[str, str]
) -> DataFrame:
    """Select the keys, ``report_columns`` as strings (null if missing), and the count of non-null property columns."""
    dtypes = dict(merged.dtypes)

    def to_string(name: str) -> Column:
        value = quoted(name) if name in dtypes else F.lit(None)
        return (
            F.array_join(value, "|")
            if dtypes.get(name) == "array<string>"
            else value.cast("string")
        )

    keys = ["day", *SHARED_COLUMNS]
    non_null_flags = F.array(
        F.lit(False), *(quoted(name).isNotNull() for name in dtypes if name not in keys)
    )
    string_columns = [
        to_string(source).alias(name) for name, source in report_columns.items()
    ]
    return merged.select(
        *keys,
        *string_columns,
        F.size(F.array_remove(non_null_flags, False)).alias("filled_columns"),
    )


def merge_event_tables(
    spark: SparkSession,
    data_dir: str,
    report_columns: Mapping[str, str] = REPORT_COLUMNS,
) -> DataFrame:
    """Write the merged wide table for each day's latest download and return its report columns."""
    merged = merge_all_properties(
        filter_latest_runs(read_export_lines(spark, data_dir))
    )
    return select_report_columns(
        replace_table(merged, f"{create_scratch_folder(spark, 'merged')}/table"),
        report_columns,
    )
