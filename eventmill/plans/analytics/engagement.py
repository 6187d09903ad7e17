"""User engagement metrics: active users, cohort retention and activity streaks.

Events are first reduced to one row per user and day or week. The size of a per-user window is therefore bounded by
the date range, regardless of how many events the user has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.events import FIRST_START, START, has, is_event_type
from eventmill.functions.clock import monday_of
from eventmill.sources.tables import read_app_events

# The number of calendar days over which each metric counts distinct users.
_ACTIVE_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 28}


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact active user counts over trailing 1-, 7- and 28-day windows for each day with events.

    On any given day, only a user's most recent active day is counted. Plain sums therefore give distinct counts,
    without replicating each user across 28 windows.
    """
    next_active_day = F.lead("export_day").over(
        Window.partitionBy("distinct_id").orderBy("export_day")
    )
    days_covered = F.least(
        F.datediff(next_active_day, "export_day"),
        F.lit(max(_ACTIVE_WINDOW_DAYS.values())),
    )
    age = F.col("age")
    return (
        events.select("distinct_id", "export_day")
        .distinct()
        .withColumn("days", days_covered)
        .groupBy("export_day", "days")
        .agg(F.count("distinct_id").alias("users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .groupBy(F.date_add("export_day", age).alias("export_day"))
        .agg(
            *(
                F.sum(F.when(age < days, F.col("users"))).alias(metric)
                for metric, days in _ACTIVE_WINDOW_DAYS.items()
            )
        )
        .filter(has("dau"))
        .withColumn("stickiness", F.try_divide("dau", "mau"))
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly and monthly active user counts for each day."""
    return rolling_active_users(read_app_events(spark, data_dir))


ACTIVE_USERS_SQL = """
SELECT d.export_day,
       count(DISTINCT distinct_id) FILTER (e.export_day = d.export_day) AS dau,
       count(DISTINCT distinct_id) FILTER (e.export_day > d.export_day - 7) AS wau,
       count(DISTINCT distinct_id) AS mau, dau / nullif(mau, 0) AS stickiness
FROM (SELECT DISTINCT export_day FROM app_events) d
JOIN app_events e ON e.export_day BETWEEN d.export_day - 27 AND d.export_day
GROUP BY d.export_day
"""


def weekly_retention(events: DataFrame) -> DataFrame:
    """Group users into cohorts by first-start week and compute the share who started a conversation each week."""
    user_weeks = (
        events.filter(is_event_type(FIRST_START, START) & has("distinct_id"))
        .groupBy("distinct_id", monday_of("export_day").alias("week"))
        .agg(
            F.bool_or(is_event_type(FIRST_START)).alias("entered"),
            F.bool_or(is_event_type(START)).alias("started"),
        )
    )
    cohort_week = F.min(F.when(F.col("entered"), F.col("week"))).over(
        Window.partitionBy("distinct_id")
    )
    # Every member appears in the cohort's first week, so the maximum weekly user count is the cohort size.
    cohort_size = F.max("seen_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.withColumn("cohort_week", cohort_week)
        .filter(F.col("week") >= F.col("cohort_week"))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        )
        .agg(
            F.count("*").alias("seen_users"),
            F.count_if("started").alias("retained_users"),
        )
        .select(
            "cohort_week",
            "week_number",
            cohort_size.alias("cohort_users"),
            "retained_users",
        )
        .filter(F.col("retained_users") > 0)
        .withColumn("retention", F.col("retained_users") / F.col("cohort_users"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each week's new users who start conversations in the following weeks."""
    return weekly_retention(read_app_events(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (SELECT distinct_id, date_trunc('week', min(export_day))::DATE AS cohort_week
          FROM app_events WHERE event_name = '{FIRST_START}' AND distinct_id IS NOT NULL GROUP BY distinct_id)
)
SELECT cohort_week, ((export_day - cohort_week) // 7)::INT AS week_number, cohort_users,
       count(DISTINCT distinct_id) AS retained_users, retained_users / cohort_users AS retention
FROM members JOIN app_events USING (distinct_id)
WHERE event_name = '{START}' AND export_day >= cohort_week
GROUP BY cohort_week, week_number, cohort_users
"""


def conversation_streaks(events: DataFrame) -> DataFrame:
    """Summarize each user's streaks of consecutive days with a start event: count, longest and current streak."""
    latest_day = events.select(F.max("export_day")).scalar()
    # Gaps and islands: the date minus its row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("distinct_id").orderBy("export_day")
    )
    streaks = (
        events.filter(is_event_type(START) & has("distinct_id"))
        .select("distinct_id", "export_day")
        .distinct()
        .withColumn("streak", F.date_sub("export_day", row_number))
        .groupBy("distinct_id", "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("export_day").alias("since"),
            F.max("export_day").alias("until"),
        )
        .withColumn(
            "current_days",
            F.when(F.col("until") == latest_day, F.col("days")).otherwise(0),
        )
    )
    return streaks.groupBy("distinct_id").agg(
        F.count("*").alias("streaks"),
        F.max("days").alias("longest_days"),
        F.min_by("since", F.struct(-F.col("days"), "since")).alias("longest_from"),
        F.max("current_days").alias("current_days"),
    )


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily conversation streaks, as a feature that measures habitual use."""
    return conversation_streaks(read_app_events(spark, data_dir))


ACTIVITY_STREAKS_SQL = f"""
WITH active AS (
    SELECT DISTINCT distinct_id, export_day FROM app_events WHERE event_name = '{START}' AND distinct_id IS NOT NULL
), streaks AS (
    SELECT distinct_id, count(*) AS days, min(export_day) AS since, max(export_day) AS until
    FROM (SELECT *, export_day - (row_number() OVER (PARTITION BY distinct_id ORDER BY export_day))::INT AS streak
          FROM active)
    GROUP BY distinct_id, streak
)
SELECT distinct_id, count(*) AS streaks, max(days) AS longest_days,
       first(since ORDER BY days DESC, since) AS longest_from,
       coalesce(max(days) FILTER (until = (SELECT max(export_day) FROM app_events)), 0) AS current_days
FROM streaks GROUP BY distinct_id
"""
