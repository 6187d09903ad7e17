"""Audits of daily event volume and delivery latency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.events import EVENT_TYPES, is_event_type, when_event_type
from eventmill.functions.clock import elapsed_sql, seconds_between
from eventmill.operators.quantiles import cumulative_histogram, quantile, quantile_sql
from eventmill.sources.tables import read_app_events


def _aggregate_by_day_and_type(df: DataFrame, type_aggs: list[Column]) -> DataFrame:
    """Aggregate each day into one struct per event type, so types with no events still get a row."""
    return (
        df.groupBy("export_day")
        .agg(F.array(*type_aggs).alias("types"))
        .select("export_day", F.inline("types"))
    )


def daily_type_counts(events: DataFrame) -> DataFrame:
    """Count events and distinct users per declared type for each day that has events, with 0 for absent types."""
    type_aggs = [
        F.struct(
            F.lit(name).alias("event_name"),
            F.sum(when_event_type(name, "count").otherwise(0)).alias("event_count"),
            F.count(when_event_type(name, "distinct_id")).alias("users"),
        )
        for name in EVENT_TYPES
    ]
    return _aggregate_by_day_and_type(
        events.groupBy("export_day", "event_name", "distinct_id").count(), type_aggs
    )


def count_events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day and declared type. A zero count indicates that a fallback table is needed."""
    return daily_type_counts(read_app_events(spark, data_dir))


COUNT_EVENTS_BY_TYPE_SQL = f"""
SELECT export_day, event_name, count(insert_id) AS event_count, count(DISTINCT distinct_id) AS users
FROM (SELECT export_day, unnest({list(EVENT_TYPES)}) AS event_name FROM (SELECT DISTINCT export_day FROM app_events))
LEFT JOIN app_events USING (export_day, event_name)
GROUP BY ALL
"""


def volume_anomalies(events: DataFrame) -> DataFrame:
    """Flag each type's daily count as low if under half its median over the prior seven days, or high if over double.

    The windows run over daily counts, so each partition holds one row per calendar day.
    """
    type_aggs = [
        F.struct(
            F.lit(name).alias("event_name"),
            F.count_if(is_event_type(name)).alias("event_count"),
        )
        for name in EVENT_TYPES
    ]
    by_type = Window.partitionBy("event_name")
    gap_end = F.coalesce(
        F.date_sub(F.lead("export_day").over(by_type.orderBy("export_day")), 1),
        "export_day",
    )
    count = F.col("event_count")
    baseline = F.col("baseline")
    return (
        _aggregate_by_day_and_type(events, type_aggs)
        .withColumn("silent_until", gap_end)
        .withColumn("day", F.explode(F.sequence("export_day", "silent_until")))
        .withColumn(
            "event_count",
            F.when(F.col("day") == F.col("export_day"), count).otherwise(0),
        )
        .withColumn(
            "week_before",
            F.collect_list(count).over(by_type.orderBy("day").rowsBetween(-7, -1)),
        )
        .filter(F.array_size("week_before") == 7)
        .select(
            "day",
            "event_name",
            "event_count",
            F.sort_array("week_before")[3].alias("baseline"),
        )
        .withColumn(
            "status",
            F.when(2 * count < baseline, "low")
            .when(count > 2 * baseline, "high")
            .otherwise("ok"),
        )
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volume drops and spikes that a check for empty extracts would miss."""
    return volume_anomalies(read_app_events(spark, data_dir))


DAILY_VOLUME_ANOMALIES_SQL = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(export_day), max(export_day), INTERVAL 1 DAY))::DATE AS export_day
    FROM app_events
), counts AS (
    SELECT export_day AS day, event_name, count(insert_id) AS event_count
    FROM (SELECT export_day, unnest({list(EVENT_TYPES)}) AS event_name FROM calendar)
    LEFT JOIN app_events USING (export_day, event_name) GROUP BY ALL
)
SELECT *, CASE WHEN 2 * event_count < baseline THEN 'low' WHEN event_count > 2 * baseline THEN 'high' ELSE 'ok' END
              AS status
FROM (SELECT *, (median(event_count) OVER week_before)::BIGINT AS baseline FROM counts
      WINDOW week_before AS (PARTITION BY event_name ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
      QUALIFY count(*) OVER week_before = 7)
"""


def lateness_by_day(events: DataFrame) -> DataFrame:
    """Compute each day's delivery latency statistics and the number of days until 99% of its events arrived."""

    def metric(name: str, value: Column) -> Column:
        return F.struct(
            F.lit(name).alias("measure"), value.cast("bigint").alias("value")
        )

    days_late = F.greatest(
        F.datediff(F.col("processed_at").cast("date"), "export_day"), F.lit(0)
    )
    metrics = F.array(
        metric("delay", seconds_between("event_time", "processed_at")),
        metric("lag", days_late),
    )
    histogram = cumulative_histogram(
        events.select("export_day", F.inline(metrics)), ["export_day", "measure"]
    )
    is_delay = F.col("measure") == "delay"
    is_lag = F.col("measure") == "lag"
    return histogram.groupBy("export_day").agg(
        F.max("group_rows").alias("event_count"),
        F.sum(F.when(is_lag & (F.col("value") > 0), F.col("rows")).otherwise(0)).alias(
            "late_events"
        ),
        quantile(50, is_delay).alias("median_delay_s"),
        quantile(99, is_delay).alias("p99_delay_s"),
        quantile(100, is_delay).alias("max_delay_s"),
        quantile(99, is_lag).cast("int").alias("settle_days"),
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late each day's events reach the provider, to determine which days need a rerun and when."""
    return lateness_by_day(read_app_events(spark, data_dir))


DELIVERY_LATENESS_SQL = f"""
SELECT export_day, count(*) AS event_count, count(*) FILTER (days_late > 0) AS late_events,
       {quantile_sql("delay", 50)} AS median_delay_s, {quantile_sql("delay", 99)} AS p99_delay_s,
       max(delay) AS max_delay_s, {quantile_sql("days_late", 99)}::INT AS settle_days
FROM (SELECT export_day, {elapsed_sql("event_time", "processed_at")} AS delay,
             greatest(processed_at::DATE - export_day, 0) AS days_late
      FROM app_events)
GROUP BY export_day
"""
