"""Incrementally update the full-history feature table so that no conversation is lost between daily runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import CONVERSATION_KEY, USER_KEY
from eventmill.plans.features.conversations import FEATURE_INPUTS
from eventmill.plans.features.deduplicated import (
    FEATURE_KEY,
    build_candidate_features,
    event_facts,
    reduce_facts,
)
from eventmill.scratch import materialize
from eventmill.sources.tables import read_app_events
from eventmill.sources.versioned import ReducedTable
from eventmill.streaming.replay import replay_events
from eventmill.streaming.runner import StreamingTable


class HistoryFeatures(StreamingTable):
    """A feature table with one row per conversation, stored alongside the facts it is derived from.

    A user's rows share the same target, so an event can affect all of them, but never another user's rows. Each
    batch therefore recomputes only the affected users.
    """

    keys = FEATURE_KEY
    columns = ("event_name", "event_time", *FEATURE_INPUTS)
    default_buckets = 8

    def __init__(
        self, spark: SparkSession, folder: str, num_buckets: int | None = None
    ):
        super().__init__(spark, folder, num_buckets)
        self.facts = ReducedTable(
            spark, f"{folder}/facts", CONVERSATION_KEY, reduce_facts, self.table.buckets
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return event_facts(events)

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        self.facts.merge(batch_df, batch_id)
        affected_users = materialize(batch_df.select(*USER_KEY).distinct())
        # The candidate set only grows, so a row disqualified by a late event is still present and can be marked deleted.
        candidates = build_candidate_features(
            self.facts.read_buckets(affected_users), affected_users
        )
        return candidates.withColumn("deleted", ~F.col("exported")).drop("exported")


def stream_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event history as a stream and return the feature table, which matches ``deduplicated_features``."""
    return replay_events(read_app_events(spark, data_dir), HistoryFeatures)
