"""Intermediate steps: each join in isolation, then the two export filters. Path lists are shown ``|``-delimited."""

from pyspark.sql import DataFrame, SparkSession

from eventmill.events import COMPLETION, EXPERIMENT, START, SUBSCRIPTION
from eventmill.plans.features.conversations import (
    EXCLUDED_FREQUENCY,
    conversation_gaps,
    has_both_times,
    is_exported,
)
from eventmill.plans.features.merge import (
    flatten_merged,
    count_events,
    merge_events,
    merge_event_structs,
    format_merged,
    formatted_merge_sql,
)
from eventmill.plans.features.timing import HOURS_SINCE_LAST_SQL
from eventmill.plans.features.users import COUNT_USER_CONVERSATIONS_SQL
from eventmill.sources.tables import read_app_events


def join_user_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each first-start event to its user's conversations. Users without a first start are dropped here."""
    return format_merged(merge_events(read_app_events(spark, data_dir), types=[]))


JOIN_USER_CONVERSATIONS_SQL = formatted_merge_sql([])


def join_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join user conversations to the paths of each completion."""
    return format_merged(merge_events(read_app_events(spark, data_dir), [COMPLETION]))


JOIN_COMPLETIONS_SQL = formatted_merge_sql([COMPLETION])


def join_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join user conversations to experiment arms. An arm applies only to the conversation it was logged in."""
    return format_merged(merge_events(read_app_events(spark, data_dir), [EXPERIMENT]))


JOIN_EXPERIMENT_SQL = formatted_merge_sql([EXPERIMENT])


def join_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join user conversations to the plan of each subscription purchased in them."""
    return format_merged(merge_events(read_app_events(spark, data_dir), [SUBSCRIPTION]))


JOIN_SUBSCRIPTIONS_SQL = formatted_merge_sql([SUBSCRIPTION])


def join_user_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the user-level target ``num_convo`` to each started conversation."""
    return format_merged(
        flatten_merged(
            merge_event_structs(
                count_events(read_app_events(spark, data_dir), types=[])
            )
        )
    )


JOIN_USER_TARGET_SQL = f"""
SELECT m.*, num_convo
FROM ({JOIN_USER_CONVERSATIONS_SQL}) m LEFT JOIN ({COUNT_USER_CONVERSATIONS_SQL}) USING (distinct_id)
WHERE EXISTS (FROM app_events s WHERE s.event_name = '{START}' AND s.distinct_id IS NOT DISTINCT FROM m.distinct_id)
"""


def join_conversation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ``hours_since_last`` to user conversations. A conversation started twice fans out to four rows here."""
    event_counts_df = count_events(read_app_events(spark, data_dir), types=[])
    merged_df = merge_event_structs(
        event_counts_df, keep_unstarted=True, gaps=conversation_gaps(event_counts_df)
    )
    return format_merged(flatten_merged(merged_df).drop("num_convo"))


JOIN_CONVERSATION_GAPS_SQL = f"""
SELECT m.*, hours_since_last
FROM ({JOIN_USER_CONVERSATIONS_SQL}) m LEFT JOIN ({HOURS_SINCE_LAST_SQL}) g
  ON m.distinct_id IS NOT DISTINCT FROM g.distinct_id AND m.conversationid IS NOT DISTINCT FROM g.conversation_id
"""


def drop_missing_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop merged rows where either timestamp string is null, which removes users without a conversation."""
    return format_merged(
        merge_events(read_app_events(spark, data_dir)).filter(has_both_times())
    )


DROP_MISSING_TIMESTAMPS_SQL = f"""
SELECT * FROM ({formatted_merge_sql()}) WHERE conversationstartedatconsta IS NOT NULL AND datelocaltimecomfirsta IS NOT NULL
"""


def exclude_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged rows to export: those with both timestamp strings and no monthly subscription."""
    return format_merged(
        merge_events(read_app_events(spark, data_dir)).filter(is_exported())
    )


EXCLUDE_MONTHLY_SQL = f"{DROP_MISSING_TIMESTAMPS_SQL} AND frequencysubcon IS DISTINCT FROM '{EXCLUDED_FREQUENCY}'"
