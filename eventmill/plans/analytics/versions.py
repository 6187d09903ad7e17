"""Conversation health metrics by app version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.events import (
    COMPLETION,
    CONVERSATION_KEY,
    START,
    has,
    is_event_type,
    when_event_type,
)
from eventmill.operators.quantiles import cumulative_histogram, quantile, quantile_sql
from eventmill.sources.tables import read_app_events


def version_health(events: DataFrame) -> DataFrame:
    """Compute conversation and completion counts and the exact median and p95 duration per app version."""
    duration = F.when(F.col("duration_s") >= 0, F.col("duration_s"))
    # One row per conversation and version keeps the window that propagates completions across versions small.
    per_version = (
        events.filter(is_event_type(START, COMPLETION) & has(*CONVERSATION_KEY))
        .groupBy(*CONVERSATION_KEY, "app_version")
        .agg(
            F.bool_or(is_event_type(START)).alias("started"),
            F.bool_or(is_event_type(COMPLETION)).alias("is_completed"),
            F.max(when_event_type(COMPLETION, duration)).alias("value"),
        )
    )
    window = Window.partitionBy(*CONVERSATION_KEY)
    with_completion = per_version.withColumns(
        {name: F.max(name).over(window) for name in ("is_completed", "value")}
    )
    num_completed = F.sum(F.when(F.col("is_completed"), F.col("rows")).otherwise(0))
    return (
        cumulative_histogram(
            with_completion.filter("started"), ["app_version", "is_completed"]
        )
        .groupBy("app_version")
        .agg(
            F.sum("rows").alias("conversations"),
            num_completed.alias("completed"),
            (num_completed / F.sum("rows")).alias("completion_rate"),
            quantile(50).alias("median_s"),
            quantile(95).alias("p95_s"),
        )
    )


def app_version_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare app versions by conversation completion rate and duration."""
    return version_health(read_app_events(spark, data_dir))


APP_VERSION_HEALTH_SQL = f"""
SELECT app_version, count(*) AS conversations, count(done) AS completed, count(done) / count(*) AS completion_rate,
       {quantile_sql("duration", 50)} AS median_s, {quantile_sql("duration", 95)} AS p95_s
FROM (SELECT DISTINCT distinct_id, conversation_id, app_version FROM app_events
      WHERE event_name = '{START}' AND distinct_id IS NOT NULL AND conversation_id IS NOT NULL)
LEFT JOIN (SELECT distinct_id, conversation_id, true AS done, max(duration_s) FILTER (duration_s >= 0) AS duration
           FROM app_events WHERE event_name = '{COMPLETION}' GROUP BY ALL) USING (distinct_id, conversation_id)
GROUP BY app_version
"""
