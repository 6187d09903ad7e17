"""Running counts: events per hour, and conversations per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import (
    CONVERSATION_KEY,
    FIRST_START,
    START,
    USER_KEY,
    has,
    is_event_type,
    when_event_type,
)
from eventmill.functions.clock import (
    HOUR_S,
    add_seconds,
    elapsed_sql,
    from_epoch_seconds,
    hours_between,
    time_bucket,
)
from eventmill.operators.copies import deduplicate_within_batches
from eventmill.sources.tables import read_app_events
from eventmill.streaming.replay import replay_events
from eventmill.streaming.runner import StreamingTable


class HourlyCounts(StreamingTable):
    """Total, anonymous and late (by over an hour) event counts per clock hour and event name."""

    keys = ("hour_start", "event_name")
    columns = ("distinct_id", "event_name", "event_time", "processed_at")

    def prepare(self, events: DataFrame) -> DataFrame:
        hour_start = from_epoch_seconds(time_bucket("event_time") * HOUR_S)
        return events.groupBy(hour_start.alias("hour_start"), "event_name").agg(
            F.count("*").alias("event_count"),
            F.count_if(~has("distinct_id")).alias("anonymous"),
            F.count_if(F.col("processed_at") > add_seconds("event_time", HOUR_S)).alias(
                "late"
            ),
        )


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event history as a stream and return the hourly counts per event type."""
    return replay_events(read_app_events(spark, data_dir), HourlyCounts)


HOURLY_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', event_time) AS hour_start, event_name, count(*) AS event_count,
       count(*) - count(distinct_id) AS anonymous,
       count(*) FILTER (processed_at > event_time + INTERVAL 1 HOUR) AS late
FROM app_events GROUP BY ALL
"""


class UserTargets(StreamingTable):
    """Each user's first start, latest start and exact conversation count, accumulated across days."""

    keys = USER_KEY
    columns = ("distinct_id", "conversation_id", "event_name", "event_time")

    def prepare(self, events: DataFrame) -> DataFrame:
        start_events = events.filter(
            is_event_type(FIRST_START, START) & has("distinct_id")
        )
        # Keep one state row per conversation id, since a per-user set could grow too large for a single task.
        conversation_starts = start_events.filter(
            is_event_type(START) & has("conversation_id")
        )
        new_conversations = deduplicate_within_batches(
            conversation_starts.select(*CONVERSATION_KEY)
        ).dropDuplicates()
        return (
            start_events.select("distinct_id", "event_name", "event_time")
            .unionByName(new_conversations, allowMissingColumns=True)
            .groupBy("distinct_id")
            .agg(
                F.min(when_event_type(FIRST_START, "event_time")).alias(
                    "first_start_at"
                ),
                F.max(when_event_type(START, "event_time")).alias("last_started_at"),
                F.count("conversation_id").alias("num_convo"),
            )
            .withColumn(
                "hours_since_start", hours_between("first_start_at", "last_started_at")
            )
        )


def stream_user_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event history as a stream and return each user's conversation count and first start."""
    return replay_events(read_app_events(spark, data_dir), UserTargets)


USER_TARGETS_SQL = f"""
SELECT distinct_id, min(event_time) FILTER (event_name = '{FIRST_START}') AS first_start_at,
       max(event_time) FILTER (event_name = '{START}') AS last_started_at,
       count(DISTINCT conversation_id) FILTER (event_name = '{START}') AS num_convo,
       {elapsed_sql("first_start_at", "last_started_at", HOUR_S)} AS hours_since_start
FROM app_events WHERE event_name IN ('{FIRST_START}', '{START}') AND distinct_id IS NOT NULL
GROUP BY distinct_id
"""
