"""Validate required columns before export, so that a run with a renamed property never overwrites a valid export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import SUBSCRIPTION
from eventmill.functions.names import property_column_name_sql
from eventmill.plans.audits.extracts import REQUIRED_PAIRS
from eventmill.plans.exports.build import export_days
from eventmill.plans.features.conversations import (
    conversation_features_sql,
    feature_events_sql,
)
from eventmill.scratch import create_scratch_folder
from eventmill.settings import Settings
from eventmill.sources.exports import read_daily_exports
from eventmill.sources.landing import list_landed_runs, stage_lines
from eventmill.sources.ndjson import VALID_LINES_SQL
from eventmill.sources.tables import (
    read_export_lines,
    read_table,
    create_small_dataframe,
)


def export_validated_runs(spark: SparkSession, settings: Settings) -> DataFrame:
    """Validate all landed runs, export each day from its latest passing run, and return a status row per run."""
    export = export_days(spark, settings, list_landed_runs(spark, settings.landing))
    statuses = [
        (
            *run,
            "blocked" if missing else "passed",
            "|".join(missing),
            run in export.runs,
        )
        for run, missing in export.missing_columns.items()
    ]
    row_counts = (
        read_daily_exports(spark, settings.exports, paths=()).groupBy("day").count()
    )
    return (
        create_small_dataframe(
            spark,
            statuses,
            "day date, run_id long, status string, missing_columns string, is_current boolean",
        )
        .join(row_counts, "day", "left")
        .withColumn(
            "row_count", F.when(F.col("is_current"), F.coalesce("count", F.lit(0)))
        )
        .drop("count")
    )


def gate_daily_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing required columns of each recent or archived run, and its exported row count if current."""
    settings = Settings.under(
        create_scratch_folder(spark, "workspace"), require_columns=True
    )
    lines = read_export_lines(spark, data_dir).unionByName(
        read_table(spark, data_dir, "archive_lines")
    )
    stage_lines(lines, settings.landing, compressed=True)
    return export_validated_runs(spark, settings)


_CURRENT_EXPORTS_SQL = conversation_features_sql(
    feature_events_sql(
        "SELECT * FROM lines JOIN judged USING (export_day, run_id) WHERE is_current"
    ),
    ["day"],
)

# DuckDB reads the first value of a duplicate JSON key, so this query is only correct for lines with unique keys.
GATE_DAILY_EXPORTS_SQL = f"""
WITH pooled AS (
    SELECT * FROM export_lines UNION ALL BY NAME SELECT * FROM archive_lines
), lines AS MATERIALIZED (
    {VALID_LINES_SQL.replace("export_lines", "pooled")}
), pairs AS (
    SELECT export_day, run_id, {property_column_name_sql("event", "property")} AS name,
           count(json_type(properties, '/' || property)) = 0
               AND (count(line_id) > 0 OR event <> '{SUBSCRIPTION}') AS missing
    FROM (SELECT export_day, run_id, pair[1] AS event, pair[2] AS property
          FROM (SELECT *, unnest({[list(pair) for pair in REQUIRED_PAIRS]}) AS pair
                FROM (SELECT DISTINCT export_day, run_id FROM pooled)))
    LEFT JOIN lines USING (export_day, run_id, event)
    GROUP BY export_day, run_id, event, property
), judged AS MATERIALIZED (
    SELECT *, run_id IS NOT DISTINCT FROM max(run_id) FILTER (names = '') OVER (PARTITION BY export_day) AS is_current
    FROM (SELECT export_day, run_id,
                 coalesce(string_agg(DISTINCT name, '|' ORDER BY name) FILTER (missing), '') AS names
          FROM pairs GROUP BY ALL)
)
SELECT export_day AS day, run_id, if(names = '', 'passed', 'blocked') AS status, names AS missing_columns, is_current,
       CASE WHEN is_current THEN coalesce(exported, 0) END AS row_count
FROM judged LEFT JOIN (SELECT day AS export_day, count(*) AS exported FROM ({_CURRENT_EXPORTS_SQL}) GROUP BY ALL)
USING (export_day)
"""
