"""User journey analytics: the onboarding funnel and time between conversations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.events import (
    COMPLETION,
    CONVERSATION_STARTS_SQL,
    FIRST_START,
    START,
    SUBSCRIPTION,
    USER_KEY,
    get_conversation_starts,
    has,
    is_event_type,
    get_user_first_starts,
)
from eventmill.functions.clock import (
    DAY_S,
    HOUR_S,
    add_seconds,
    elapsed_sql,
    hours_between,
    monday_of,
    seconds_between,
)
from eventmill.operators.joins import salted_join
from eventmill.operators.windows import top_per_group, with_lag
from eventmill.sources.tables import read_app_events

# Ordered funnel stages after a user's first start, mapped to their event names.
_FUNNEL_STAGES = {"started": START, "completed": COMPLETION, "subscribed": SUBSCRIPTION}
_FUNNEL_WINDOW_S = 7 * DAY_S


def first_week_funnel(events: DataFrame) -> DataFrame:
    """Count the users in each daily cohort who reached each stage, in order, within a week of their first start.

    The window function only processes the distinct timestamps in a user's first week. Provider timestamps have
    one-second resolution, so a window partition has at most 604,801 rows, even for a shared account.
    """
    funnel_events = events.filter(
        is_event_type(FIRST_START, *_FUNNEL_STAGES.values()) & has("distinct_id")
    )
    stage_flags = (
        salted_join(
            funnel_events.select("distinct_id", "event_name", "event_time"),
            get_user_first_starts(events),
            USER_KEY,
        )
        .filter(
            F.col("event_time").between(
                F.col("entered_at"), add_seconds("entered_at", _FUNNEL_WINDOW_S)
            )
        )
        .groupBy("distinct_id", "entered_at", "event_time")
        .agg(
            *(
                F.bool_or(is_event_type(event_name)).alias(stage)
                for stage, event_name in _FUNNEL_STAGES.items()
            )
        )
    )
    cumulative_window = Window.partitionBy("distinct_id").orderBy("event_time")
    reached_previous = F.lit(True)
    for stage in _FUNNEL_STAGES:
        stage_flags = stage_flags.withColumn(
            stage, F.bool_or(F.col(stage) & reached_previous).over(cumulative_window)
        )
        reached_previous = F.col(stage)
    return (
        stage_flags.groupBy("distinct_id", "entered_at")
        .agg(*(F.bool_or(stage).alias(stage) for stage in _FUNNEL_STAGES))
        .groupBy(F.col("entered_at").cast("date").alias("cohort_day"))
        .agg(
            F.count("*").alias("entered"),
            *(F.count_if(stage).alias(stage) for stage in _FUNNEL_STAGES),
        )
        .withColumn("conversion", F.col("subscribed") / F.col("entered"))
    )


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversation start, completion and subscription funnel for each daily cohort of new users."""
    return first_week_funnel(read_app_events(spark, data_dir))


def _stage_reached_at_sql(event_name: str, lower_bound_col: str) -> str:
    return f"""(SELECT min(event_time) FROM app_events e WHERE e.distinct_id = u.distinct_id
                AND event_name = '{event_name}' AND event_time BETWEEN {lower_bound_col} AND entered_at + INTERVAL 168 HOUR)"""


ONBOARDING_FUNNEL_SQL = f"""
WITH entered AS (
    SELECT distinct_id, min(event_time) AS entered_at
    FROM app_events WHERE event_name = '{FIRST_START}' AND distinct_id IS NOT NULL GROUP BY distinct_id
), started AS (SELECT *, {_stage_reached_at_sql(START, "entered_at")} AS started_at FROM entered u),
completed AS (SELECT *, {_stage_reached_at_sql(COMPLETION, "started_at")} AS completed_at FROM started u),
subscribed AS (SELECT *, {_stage_reached_at_sql(SUBSCRIPTION, "completed_at")} AS subscribed_at FROM completed u)
SELECT entered_at::DATE AS cohort_day, count(*) AS entered, count(started_at) AS started,
       count(completed_at) AS completed, count(subscribed_at) AS subscribed,
       count(subscribed_at) / count(*) AS conversion
FROM subscribed GROUP BY cohort_day
"""


def return_survival_curve(events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of the hours between a user's first two conversations.

    Users with one conversation are right-censored at the latest event time. The unpartitioned windows process one
    row per ``wait_hours`` value, so their size is bounded by the time span of the data.
    """
    first_two_starts = top_per_group(
        get_conversation_starts(events), USER_KEY, ["began_at"], 2
    )
    users = first_two_starts.groupBy("distinct_id").agg(
        F.min("began_at").alias("first_at"),
        F.max(F.when(F.col("place") == 2, F.col("began_at"))).alias("second_at"),
    )
    observation_end = F.coalesce(
        "second_at", events.select(F.max("event_time")).scalar()
    )
    counts_by_hour = (
        users.withColumn("wait_hours", hours_between("first_at", observation_end))
        .groupBy("wait_hours")
        .agg(
            F.count("second_at").alias("returned"),
            F.count_if(~has("second_at")).alias("censored"),
        )
    )
    at_risk = F.sum(F.col("returned") + F.col("censored")).over(
        Window.orderBy(F.desc("wait_hours"))
    )
    survival_probability = F.product(1 - F.col("returned") / F.col("at_risk")).over(
        Window.orderBy("wait_hours")
    )
    return counts_by_hour.withColumn("at_risk", at_risk).select(
        "wait_hours",
        "at_risk",
        "returned",
        "censored",
        survival_probability.alias("not_yet_back"),
    )


def time_to_second_conversation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time to a second conversation, treating users who have not yet returned as censored."""
    return return_survival_curve(read_app_events(spark, data_dir))


TIME_TO_SECOND_CONVERSATION_SQL = f"""
WITH users AS (
    SELECT list(began_at ORDER BY began_at) AS times, (SELECT max(event_time) FROM app_events) AS newest
    FROM ({CONVERSATION_STARTS_SQL}) GROUP BY distinct_id
), waits AS (
    SELECT {elapsed_sql("times[1]", "coalesce(times[2], newest)", HOUR_S)} AS wait_hours,
           (sum(count(*)) OVER (ORDER BY wait_hours DESC))::BIGINT AS at_risk,
           count(times[2]) AS returned, count(*) - count(times[2]) AS censored
    FROM users GROUP BY wait_hours
)
SELECT *, product(1 - returned / at_risk) OVER (ORDER BY wait_hours) AS not_yet_back FROM waits
"""


def weekly_gap_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate weekly percentiles of the seconds since a user's previous conversation, within 0.1% rank error."""
    starts = get_conversation_starts(events)
    gap = seconds_between("previous_began_at", "began_at")
    estimates = F.percentile_approx(
        gap, [percentile / 100 for percentile in percentiles], accuracy=1000
    )
    return (
        with_lag(starts, USER_KEY, ["began_at"], "began_at")
        .filter(has("previous_began_at"))
        .groupBy(monday_of("began_at").alias("week"))
        .agg(
            F.count("*").alias("gaps"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("week", "gaps", F.explode("estimates").alias("percentile", "gap_s"))
        .select("week", "percentile", "gaps", "gap_s")
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weekly percentiles of the time between a user's consecutive conversations."""
    return weekly_gap_quantiles(read_app_events(spark, data_dir))
