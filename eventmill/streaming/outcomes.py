"""Match conversation starts to their completions in a stream, allowing for out-of-order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import (
    COMPLETION,
    CONVERSATION_STARTS_SQL,
    CONVERSATION_KEY,
    START,
    has,
    is_event_type,
    when_event_type,
)
from eventmill.functions.clock import (
    HOUR_S,
    add_seconds,
    elapsed_sql,
    seconds_between,
    time_bucket,
)
from eventmill.sources.tables import read_app_events
from eventmill.streaming.replay import replay_events
from eventmill.streaming.runner import StreamingTable

COMPLETION_TIMEOUT_S = HOUR_S


class ConversationOutcomes(StreamingTable):
    """The outcome of each conversation: ``completed`` within an hour of its start, ``abandoned`` or ``open``.

    A late-arriving start event can move a conversation's start time earlier, so completions must be kept in state.
    State is keyed by conversation and clock hour, and holds the distinct completion times that a start in that hour
    could match. This bounds the size of each state row, even if a faulty client reuses a conversation id forever.
    """

    keys = (*CONVERSATION_KEY, "slot")
    columns = (*CONVERSATION_KEY, "event_name", "event_time")

    def prepare(self, events: DataFrame) -> DataFrame:
        slot = time_bucket("event_time", COMPLETION_TIMEOUT_S)
        # Every event also updates a global row with null keys, which tracks the stream's maximum event time.
        global_slot = F.lit(None)
        slots = (
            F.when(
                has(*CONVERSATION_KEY) & is_event_type(START),
                F.array(global_slot, slot),
            )
            .when(
                has(*CONVERSATION_KEY) & is_event_type(COMPLETION),
                F.array(global_slot, slot - 1, slot),
            )
            .otherwise(F.array(global_slot))
        )
        completions_within_timeout = F.filter(
            "completion_times",
            lambda ts: ts.between(
                F.col("began_at"), add_seconds("began_at", COMPLETION_TIMEOUT_S)
            ),
        )
        return (
            events.withColumn("slot", F.explode(slots))
            .withColumns(
                {
                    name: F.when(has("slot"), F.col(name))
                    for name in (*CONVERSATION_KEY, "event_name")
                }
            )
            .groupBy(*self.keys)
            .agg(
                F.min(when_event_type(START, "event_time")).alias("began_at"),
                F.collect_set(when_event_type(COMPLETION, "event_time")).alias(
                    "completion_times"
                ),
                F.max("event_time").alias("newest_at"),
            )
            .select(
                *self.keys,
                "began_at",
                F.array_min(completions_within_timeout).alias("completed_at"),
                "newest_at",
            )
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.filter(has("began_at") | ~has("slot"))

    def read(self) -> DataFrame:
        """Return one row per conversation, with its outcome as of the maximum event time seen so far."""
        matches = self.table.read()
        max_event_time = matches.filter(~has("slot")).select("newest_at").scalar()
        outcome = (
            F.when(has("completed_at"), "completed")
            .when(
                max_event_time > add_seconds("began_at", COMPLETION_TIMEOUT_S),
                "abandoned",
            )
            .otherwise("open")
        )
        return (
            matches.filter(has("slot"))
            .groupBy(*CONVERSATION_KEY)
            .agg(
                F.min("began_at").alias("began_at"),
                F.min_by("completed_at", "slot").alias("completed_at"),
            )
            .withColumns(
                {
                    "seconds_taken": seconds_between("began_at", "completed_at"),
                    "outcome": outcome,
                }
            )
        )


def stream_conversation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event history as a stream and return each conversation's outcome."""
    return replay_events(read_app_events(spark, data_dir), ConversationOutcomes)


CONVERSATION_OUTCOMES_SQL = f"""
SELECT *, {elapsed_sql("began_at", "completed_at")} AS seconds_taken,
       CASE WHEN completed_at IS NOT NULL THEN 'completed'
            WHEN (SELECT max(event_time) FROM app_events) > began_at + INTERVAL 1 HOUR THEN 'abandoned'
            ELSE 'open' END AS outcome
FROM (SELECT *, (SELECT min(event_time) FROM app_events e
                 WHERE event_name = '{COMPLETION}' AND e.distinct_id = c.distinct_id
                   AND e.conversation_id = c.conversation_id
                   AND event_time BETWEEN began_at AND began_at + INTERVAL 1 HOUR) AS completed_at
      FROM ({CONVERSATION_STARTS_SQL}) c)
"""
