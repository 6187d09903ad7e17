"""Streaming sessionization of user events with a 30-minute inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.events import START, has, is_event_type
from eventmill.functions.clock import add_seconds, time_bucket
from eventmill.scratch import materialize
from eventmill.sources.tables import read_app_events
from eventmill.streaming.replay import replay_events
from eventmill.streaming.runner import StreamingTable

SESSION_GAP_S = 1800


def build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate events per user and 30-minute bucket. Events in the same bucket always share a session."""
    return (
        events.groupBy(
            "distinct_id", time_bucket("event_time", SESSION_GAP_S).alias("slot")
        )
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("event_count"),
            F.count_if(is_event_type(START)).alias("start_rows"),
        )
        .drop("slot")
    )


def compute_session_changes(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial and ``stored`` sessions within the inactivity gap, returning upserts and ``deleted`` rows.

    A user has at most two input rows per 30 minutes, so window size is bounded by time range, not event volume.
    """
    user_window = Window.partitionBy("distinct_id").orderBy("session_start", "stored")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col("session_start") > add_seconds(max_previous_end, SESSION_GAP_S),
        F.lit(True),
    )
    merged_start = F.max(F.when(F.col("opens"), F.col("session_start"))).over(
        user_window
    )
    session_window = Window.partitionBy("distinct_id", "opened_at")
    # Sessions are keyed by start time, so the stored row must be deleted when a merge moves its start earlier.
    is_superseded = F.col("stored") & (F.col("session_start") > F.col("opened_at"))
    return (
        partial_sessions.withColumn("opens", is_new_session)
        .withColumn("opened_at", merged_start)
        .withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                "event_count": F.sum("event_count").over(session_window),
                "start_rows": F.sum("start_rows").over(session_window),
                "changed": F.bool_or(~F.col("stored")).over(session_window),
            }
        )
        .filter((F.col("opens") & F.col("changed")) | is_superseded)
        .select(
            "distinct_id",
            "session_start",
            "session_end",
            "event_count",
            "start_rows",
            is_superseded.alias("deleted"),
        )
    )


class UserSessions(StreamingTable):
    """Streaming table of sessions per identified user. A late event can extend a session or merge two.

    Spark's ``session_window`` would need a watermark to emit changes, and would then drop late events.
    """

    keys = ("distinct_id", "session_start")
    columns = ("distinct_id", "event_name", "event_time")
    default_buckets = 8

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(has("distinct_id"))

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        partial_sessions = materialize(build_partial_sessions(batch)).withColumn(
            "stored", F.lit(False)
        )
        if self.table.versions():
            stored_sessions = self.table.read_matching(
                partial_sessions.select("distinct_id")
            )
            partial_sessions = partial_sessions.unionByName(
                stored_sessions.withColumn("stored", F.lit(True))
            )
        return compute_session_changes(partial_sessions)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical events as a stream and return the resulting user sessions."""
    return replay_events(read_app_events(spark, data_dir), UserSessions)


USER_SESSIONS_SQL = f"""
SELECT distinct_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count,
       count(*) FILTER (event_name = '{START}') AS start_rows
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY distinct_id ORDER BY event_time) AS visit
      FROM (SELECT distinct_id, event_name, event_time,
                   event_time > lag(event_time) OVER (PARTITION BY distinct_id ORDER BY event_time)
                       + INTERVAL {SESSION_GAP_S} SECOND AS opens
            FROM app_events WHERE distinct_id IS NOT NULL))
GROUP BY distinct_id, visit
"""
