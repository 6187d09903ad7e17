"""Per-user features: the prediction target, the experiment arm and a one-row summary of each user's history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import (
    COMPLETION,
    EXPERIMENT,
    FIRST_START,
    START,
    SUBSCRIPTION,
    has,
    is_event_type,
    when_event_type,
)
from eventmill.functions.encoders import (
    encode_arm,
    encode_arm_sql,
    path_name,
    path_set_sql,
)
from eventmill.sources.tables import read_app_events


def conversation_counts(events: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count distinct conversations (``num_convo``) and start events (``start_rows``) per known user with a start."""
    return (
        events.filter(is_event_type(START) & has("distinct_id"))
        .groupBy(*scope, "distinct_id")
        .agg(
            F.count_distinct("conversation_id").alias("num_convo"),
            F.count("*").alias("start_rows"),
        )
    )


def count_user_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's prediction target: the total number of conversations they started."""
    return conversation_counts(read_app_events(spark, data_dir))


COUNT_USER_CONVERSATIONS_SQL = f"""
SELECT distinct_id, count(DISTINCT conversation_id) AS num_convo, count(*) AS start_rows
FROM app_events WHERE event_name = '{START}' AND distinct_id IS NOT NULL GROUP BY ALL
"""


def user_experiment_arms(events: DataFrame) -> DataFrame:
    """Return the first ``ab_value`` assigned to each user in the voice experiment."""
    return (
        events.filter(is_event_type(EXPERIMENT) & has("distinct_id", "ab_value"))
        .groupBy("distinct_id")
        .agg(F.min(F.struct("event_time", "ab_value"))["ab_value"].alias("ab_value"))
    )


USER_ARMS_SQL = f"""
SELECT distinct_id, first(ab_value ORDER BY event_time, ab_value) AS ab_value
FROM app_events WHERE event_name = '{EXPERIMENT}' AND distinct_id IS NOT NULL AND ab_value IS NOT NULL
GROUP BY distinct_id
"""


def summarize_users(events: DataFrame) -> DataFrame:
    """Return one row per known user: first-start and last-seen times, activity counts, arm and subscription flag."""

    def metric_entry(metric: str, value: Column) -> Column:
        return F.struct(F.lit(metric).alias("kind"), value.alias("value"))

    # Four distinct counts in one aggregation would expand every event into five rows. Emitting only the values
    # present on each event, tagged with their metric name, needs a single deduplication step.
    metric_entries = F.concat(
        F.array(
            metric_entry("active_days", F.col("export_day").cast("string")),
            metric_entry("num_convo", when_event_type(START, "conversation_id")),
            metric_entry("completed", when_event_type(COMPLETION, "conversation_id")),
        ),
        F.transform(
            F.coalesce(when_event_type(COMPLETION, "paths_completed"), F.array()),
            lambda label: metric_entry("paths_tried", path_name(label)),
        ),
    )
    metrics = ("active_days", "num_convo", "completed", "paths_tried")
    users = (
        events.filter(has("distinct_id"))
        .select("distinct_id", "event_name", "event_time", F.inline(metric_entries))
        .filter(has("value"))
        .groupBy("distinct_id", "kind", "value")
        .agg(
            F.min(when_event_type(FIRST_START, "event_time")).alias("first_start_at"),
            F.max("event_time").alias("last_seen_at"),
            F.bool_or(is_event_type(SUBSCRIPTION)).alias("subscribed"),
        )
        .groupBy("distinct_id")
        .agg(
            F.min("first_start_at").alias("first_start_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            *(F.count_if(F.col("kind") == metric).alias(metric) for metric in metrics),
            F.bool_or("subscribed").alias("subscribed"),
        )
    )
    return users.join(user_experiment_arms(events), "distinct_id", "left").select(
        "distinct_id",
        "first_start_at",
        "last_seen_at",
        *metrics,
        encode_arm(F.col("ab_value")).alias("arm"),
        "subscribed",
    )


def user_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event history into one row per user with the features and the prediction target."""
    return summarize_users(read_app_events(spark, data_dir))


USER_FEATURE_TABLE_SQL = f"""
SELECT distinct_id,
       min(event_time) FILTER (event_name = '{FIRST_START}') AS first_start_at,
       max(event_time) AS last_seen_at,
       count(DISTINCT export_day) AS active_days,
       count(DISTINCT conversation_id) FILTER (event_name = '{START}') AS num_convo,
       count(DISTINCT conversation_id) FILTER (event_name = '{COMPLETION}') AS completed,
       coalesce(list_unique(flatten(list(paths) FILTER (event_name = '{COMPLETION}'))), 0)::BIGINT AS paths_tried,
       any_value({encode_arm_sql("arms.ab_value")}) AS arm,
       bool_or(event_name = '{SUBSCRIPTION}') AS subscribed
FROM (SELECT *, {path_set_sql("paths_completed")} AS paths FROM app_events WHERE distinct_id IS NOT NULL)
LEFT JOIN ({USER_ARMS_SQL}) arms USING (distinct_id)
GROUP BY distinct_id
"""
