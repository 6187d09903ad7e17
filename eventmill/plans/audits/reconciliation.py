"""Reconcile downloaded lines with the provider's event history for the same days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import has
from eventmill.operators.joins import null_safe_join, semi_join
from eventmill.plans.ingest.declared import (
    DECLARED_PROPERTIES,
    DEVICE_PROPERTIES,
    to_event_history,
)
from eventmill.scratch import materialize
from eventmill.sources.landing import first_and_latest_runs, in_runs
from eventmill.sources.tables import read_app_events, read_table

EVENT_KEY = ("export_day", "event_name", "event_time", "distinct_id", "insert_id")
_COMPARED_COLUMNS = sorted({*DECLARED_PROPERTIES, *DEVICE_PROPERTIES} - set(EVENT_KEY))


def compare_histories(downloaded: DataFrame, history: DataFrame) -> DataFrame:
    """Return events that are missing from one of two event histories, or whose row counts or values differ.

    A column differs if its sets of values on the two sides are unequal, treating null as a value. The fields of
    ``device`` are compared as columns, and arrays are compared as their non-null elements joined by ``|``.
    """

    def flatten_and_tag(events: DataFrame, is_downloaded: bool) -> DataFrame:
        joined_arrays = {
            name: F.array_join(name, "|")
            for name, dtype in events.dtypes
            if dtype == "array<string>"
        }
        flattened = events.withColumns(joined_arrays).select("*", "device.*")
        return flattened.select(
            *EVENT_KEY, *_COMPARED_COLUMNS, F.lit(is_downloaded).alias("is_line")
        )

    line_rows = F.col("line_rows")
    history_rows = F.col("history_rows")
    versions = materialize(
        flatten_and_tag(downloaded, True)
        .unionByName(flatten_and_tag(history, False))
        .groupBy(*EVENT_KEY, *_COMPARED_COLUMNS)
        .agg(
            F.count_if("is_line").alias("line_rows"),
            F.count_if(~F.col("is_line")).alias("history_rows"),
        )
    )
    event_counts = versions.groupBy(*EVENT_KEY).agg(
        F.sum(line_rows).alias("line_rows"),
        F.sum(history_rows).alias("history_rows"),
        F.count("*").alias("versions"),
    )
    candidates = materialize(
        event_counts.filter((line_rows != history_rows) | (F.col("versions") > 1))
    )
    in_both_sources = (line_rows > 0) & (history_rows > 0)
    # Nearly all events have a single version that matches on both sides, so explode only the rest into column values.
    candidate_versions = semi_join(
        versions, candidates.filter(in_both_sources).select(*EVENT_KEY)
    )
    status = (
        F.when(line_rows == 0, "only_history")
        .when(history_rows == 0, "only_lines")
        .when(has("differing"), "values_differ")
        .when(line_rows != history_rows, "counts_differ")
    )
    column_names = F.when(in_both_sources, F.concat_ws("|", "differing"))
    return (
        null_safe_join(
            candidates, _differing_columns(candidate_versions), EVENT_KEY, "left"
        )
        .select(
            *EVENT_KEY,
            status.alias("status"),
            line_rows,
            history_rows,
            column_names.alias("differing_columns")
        )
        .filter(has("status"))
    )


def _differing_columns(versions: DataFrame) -> DataFrame:
    values = F.create_map(
        *(
            expr
            for name in _COMPARED_COLUMNS
            for expr in (F.lit(name), F.col(name).cast("string"))
        )
    )
    return (
        versions.select(
            *EVENT_KEY,
            "line_rows",
            "history_rows",
            F.explode(values).alias("column", "value")
        )
        .groupBy(*EVENT_KEY, "column", "value")
        .agg(F.least(F.sum("line_rows"), F.sum("history_rows")).alias("on_both"))
        .filter(F.col("on_both") == 0)
        .groupBy(*EVENT_KEY)
        .agg(F.sort_array(F.collect_set("column")).alias("differing"))
    )


def reconcile_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between each archived day's latest download and the event history for that day."""
    lines = read_table(spark, data_dir, "archive_lines")
    latest_runs = first_and_latest_runs(lines)[1]
    history = read_app_events(spark, data_dir).filter(
        F.col("export_day").isin([run.export_day for run in latest_runs])
    )
    return compare_histories(
        to_event_history(lines.filter(in_runs(latest_runs))), history
    )
