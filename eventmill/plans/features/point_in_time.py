"""Point-in-time conversation features, computed only from the user's events before the conversation began."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import (
    COMPLETION,
    CONVERSATION_STARTS_SQL,
    CONVERSATION_KEY,
    SUBSCRIPTION,
    USER_KEY,
    get_conversation_starts,
    has,
    is_event_type,
)
from eventmill.functions.clock import DAY_S, add_seconds
from eventmill.operators.windows import with_running_aggregates
from eventmill.sources.tables import read_app_events

_CONVERSATION_COUNTS = ("prior_convos", "prior_24h", "prior_7d")


def features_before_conversations(events: DataFrame) -> DataFrame:
    """Return one row per conversation with the user's prior conversation and completion counts and latest plan.

    Joining each conversation to all earlier events would be quadratic in a user's history. Instead, each event
    is converted to timestamped counter deltas, and each conversation takes the running totals as of its
    start time.
    """

    def build_delta(offset_s: int, conversation_id: Column, *increments: int) -> Column:
        counters = (
            F.lit(value).alias(name)
            for name, value in zip(_CONVERSATION_COUNTS, increments, strict=True)
        )
        return F.struct(
            add_seconds("began_at", offset_s).alias("at"),
            conversation_id.alias("conversation_id"),
            *counters,
        )

    null_id = F.lit(None).cast("string")
    snapshot_marker = build_delta(0, F.col("conversation_id"), 0, 0, 0)
    start_delta = build_delta(0, null_id, 1, 1, 1)
    expiry_24h = build_delta(DAY_S, null_id, 0, -1, 0)
    expiry_7d = build_delta(7 * DAY_S, null_id, 0, 0, -1)
    conversations = get_conversation_starts(events).select(
        "distinct_id",
        F.inline(F.array(snapshot_marker, start_delta, expiry_24h, expiry_7d)),
    )
    completions = (
        events.filter(is_event_type(COMPLETION) & has(*CONVERSATION_KEY))
        .groupBy(*CONVERSATION_KEY)
        .agg(F.min("event_time").alias("at"))
        .select("distinct_id", "at", F.lit(1).alias("prior_completed"))
    )
    plans = (
        events.filter(is_event_type(SUBSCRIPTION) & has("distinct_id", "frequency"))
        .groupBy("distinct_id", F.col("event_time").alias("at"))
        .agg(F.min("frequency").alias("frequency"))
        .select("distinct_id", "at", F.struct("at", "frequency").alias("plan"))
    )
    deltas = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        (conversations, completions, plans),
    )
    count_columns = (*_CONVERSATION_COUNTS, "prior_completed")
    # Sort snapshot markers before deltas with the same timestamp, so totals include only strictly earlier events.
    order_by = ["at", F.asc_nulls_last("conversation_id")]
    return (
        with_running_aggregates(
            deltas, USER_KEY, order_by, sums=count_columns, maxima=["plan"]
        )
        .filter(has("conversation_id"))
        .select(
            *CONVERSATION_KEY,
            F.col("at").alias("began_at"),
            *(F.coalesce(name, F.lit(0)).alias(name) for name in count_columns),
            F.col("plan.frequency").alias("last_frequency"),
        )
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each conversation's features from its user's earlier events only, to prevent data leakage."""
    return features_before_conversations(read_app_events(spark, data_dir))


POINT_IN_TIME_FEATURES_SQL = f"""
WITH conversations AS ({CONVERSATION_STARTS_SQL})
SELECT c.*,
       (SELECT count(*) FROM conversations p WHERE p.distinct_id = c.distinct_id AND p.began_at < c.began_at)
           AS prior_convos,
       (SELECT count(*) FROM conversations p WHERE p.distinct_id = c.distinct_id AND p.began_at < c.began_at
           AND p.began_at >= c.began_at - INTERVAL 24 HOUR) AS prior_24h,
       (SELECT count(*) FROM conversations p WHERE p.distinct_id = c.distinct_id AND p.began_at < c.began_at
           AND p.began_at >= c.began_at - INTERVAL 168 HOUR) AS prior_7d,
       (SELECT count(DISTINCT e.conversation_id) FROM app_events e WHERE e.event_name = '{COMPLETION}'
           AND e.distinct_id = c.distinct_id AND e.event_time < c.began_at) AS prior_completed,
       (SELECT first(e.frequency ORDER BY e.event_time DESC, e.frequency) FROM app_events e
        WHERE e.event_name = '{SUBSCRIPTION}' AND e.frequency IS NOT NULL
           AND e.distinct_id = c.distinct_id AND e.event_time < c.began_at) AS last_frequency
FROM conversations c
"""
