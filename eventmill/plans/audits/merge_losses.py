"""Audits of row loss and join fan-out in the feature merge, computed from event counts without running it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import (
    COMPLETION,
    CONVERSATION_KEY,
    EXPERIMENT,
    FIRST_START,
    START,
    SUBSCRIPTION,
    USER_KEY,
    has,
    is_event_type,
    when_event_type,
)
from eventmill.operators.joins import find_hot_keys, salted_join
from eventmill.plans.features.conversations import EXCLUDED_FREQUENCY
from eventmill.plans.features.merge import OUTCOME_TYPES
from eventmill.sources.tables import read_app_events

_SAME_USER_SQL = "o.distinct_id IS NOT DISTINCT FROM e.distinct_id"
_SAME_CONVERSATION_SQL = (
    f"{_SAME_USER_SQL} AND o.conversation_id IS NOT DISTINCT FROM e.conversation_id"
)


def start_attrition(events: DataFrame) -> DataFrame:
    """Count each day's start events by the first daily job filter that drops them, or as ``exported`` if none does.

    The counts roll up from conversations to users to days, so the report needs no join.
    """
    is_monthly = F.col("frequency").eqNullSafe(EXCLUDED_FREQUENCY)
    conversations = (
        events.filter(is_event_type(FIRST_START, START, SUBSCRIPTION))
        .groupBy("export_day", *CONVERSATION_KEY)
        .agg(
            F.count_if(is_event_type(START)).alias("starts"),
            F.count(when_event_type(START, "conversation_started_at")).alias("timed"),
            F.bool_and(when_event_type(SUBSCRIPTION, is_monthly)).alias("only_monthly"),
            F.bool_or(when_event_type(FIRST_START, has("local_time"))).alias(
                "first_start_is_timed"
            ),
        )
    )
    users = conversations.groupBy("export_day", "distinct_id").agg(
        F.sum("starts").alias("starts"),
        F.sum("timed").alias("timed"),
        F.sum(F.when(F.col("only_monthly"), F.col("timed")).otherwise(0)).alias(
            "monthly"
        ),
        F.bool_or("first_start_is_timed").alias("first_start_is_timed"),
    )
    starts = F.col("starts")
    timestamped = F.col("timed")
    monthly = F.col("monthly")
    # Null if the user has no first-start event that day.
    first_start_has_time = F.col("first_start_is_timed")
    outcomes = {
        "no_first_start": F.when(first_start_has_time.isNull(), starts),
        "missing_time": F.when(first_start_has_time, starts - timestamped).when(
            ~first_start_has_time, starts
        ),
        "monthly": F.when(first_start_has_time, monthly),
        "exported": F.when(first_start_has_time, timestamped - monthly),
    }
    return (
        users.groupBy("export_day")
        .agg(
            F.sum(starts).alias("starts"),
            *(F.sum(row_count).alias(name) for name, row_count in outcomes.items()),
        )
        .unpivot(["export_day", "starts"], list(outcomes), "outcome", "start_rows")
        .filter(F.col("start_rows") > 0)
        .select(
            "export_day",
            "outcome",
            "start_rows",
            (F.col("start_rows") / starts).alias("share"),
        )
    )


def feature_row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many conversation starts each filter in the daily job excludes from each day's export."""
    return start_attrition(read_app_events(spark, data_dir))


def _same_day_sql(event_name: str, condition: str) -> str:
    return f"SELECT 1 FROM app_events o WHERE o.event_name = '{event_name}' AND o.export_day = e.export_day AND {condition}"


FEATURE_ROW_ATTRITION_SQL = f"""
SELECT export_day, outcome, count(*) AS start_rows, count(*) / sum(count(*)) OVER (PARTITION BY export_day) AS share
FROM (SELECT export_day, CASE
          WHEN NOT EXISTS ({_same_day_sql(FIRST_START, _SAME_USER_SQL)}) THEN 'no_first_start'
          WHEN conversation_started_at IS NULL
               OR NOT EXISTS ({_same_day_sql(FIRST_START, _SAME_USER_SQL)} AND o.local_time IS NOT NULL)
              THEN 'missing_time'
          WHEN EXISTS ({_same_day_sql(SUBSCRIPTION, _SAME_CONVERSATION_SQL)})
               AND NOT EXISTS ({_same_day_sql(SUBSCRIPTION, _SAME_CONVERSATION_SQL)}
                               AND o.frequency IS DISTINCT FROM '{EXCLUDED_FREQUENCY}') THEN 'monthly'
          ELSE 'exported' END AS outcome
      FROM app_events e WHERE event_name = '{START}')
GROUP BY export_day, outcome
"""


def daily_divergence(events: DataFrame) -> DataFrame:
    """Find conversations where a daily run diverges from the full history, as ``lost`` or ``target_differs``."""
    user_day_key = ["export_day", "distinct_id"]
    is_start = is_event_type(START) & has(*CONVERSATION_KEY)
    # First-start events are represented as rows with a null conversation_id.
    start_events = events.filter(
        is_start | (is_event_type(FIRST_START) & has("distinct_id"))
    ).select(
        *user_day_key,
        when_event_type(START, "conversation_id").alias("conversation_id"),
    )
    has_first_start = F.bool_or(~has("conversation_id"))
    daily = start_events.groupBy(*user_day_key).agg(
        F.count_distinct("conversation_id").alias("daily_num_convo"),
        has_first_start.alias("entered_that_day"),
    )
    history = start_events.groupBy("distinct_id").agg(
        F.count_distinct("conversation_id").alias("history_num_convo"),
        has_first_start.alias("entered"),
    )
    target_differs = F.col("daily_num_convo") != F.col("history_num_convo")
    divergence = F.when(~F.col("entered_that_day"), "lost").when(
        target_differs, "target_differs"
    )
    mismatches = (
        daily.join(history.filter("entered"), "distinct_id")
        .select(
            *user_day_key,
            divergence.alias("divergence"),
            "daily_num_convo",
            "history_num_convo",
        )
        .filter(has("divergence"))
    )
    starts = events.filter(is_start).select(*user_day_key, "conversation_id")
    return salted_join(
        starts.distinct(),
        mismatches,
        user_day_key,
        hot=find_hot_keys(starts, user_day_key),
    )


def daily_history_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate daily runs against a run over the full history."""
    return daily_divergence(read_app_events(spark, data_dir))


DAILY_HISTORY_DIVERGENCE_SQL = f"""
SELECT * FROM (
    SELECT export_day, distinct_id, conversation_id,
           CASE WHEN NOT EXISTS ({_same_day_sql(FIRST_START, _SAME_USER_SQL)}) THEN 'lost'
                WHEN daily_num_convo <> history_num_convo THEN 'target_differs' END AS divergence,
           daily_num_convo, history_num_convo
    FROM (SELECT *, count(*) OVER (PARTITION BY distinct_id, export_day) AS daily_num_convo,
                 count(DISTINCT conversation_id) OVER (PARTITION BY distinct_id) AS history_num_convo
          FROM (SELECT DISTINCT export_day, distinct_id, conversation_id FROM app_events
                WHERE event_name = '{START}' AND conversation_id IS NOT NULL
                  AND distinct_id IN (SELECT distinct_id FROM app_events WHERE event_name = '{FIRST_START}'))) e
) WHERE divergence IS NOT NULL
"""


def merge_fanout(events: DataFrame) -> DataFrame:
    """Return started conversations that fan out to multiple merged rows, with the event counts that cause it."""
    outcomes = {
        "completions": COMPLETION,
        "experiments": EXPERIMENT,
        "subscriptions": SUBSCRIPTION,
    }
    conversations = (
        events.filter(is_event_type(START, *OUTCOME_TYPES))
        .groupBy(*CONVERSATION_KEY)
        .agg(
            *(
                F.count_if(is_event_type(name)).alias(column)
                for column, name in {"starts": START, **outcomes}.items()
            )
        )
        .filter(F.col("starts") > 0)
    )
    users = (
        events.filter(is_event_type(FIRST_START))
        .groupBy("distinct_id")
        .agg(F.count("*").alias("first_starts"))
    )
    # The start count is squared because each start is joined back to the gaps of all starts in its conversation.
    merged_rows = F.col("first_starts") * F.col("starts") * F.col("starts")
    for column in outcomes:
        merged_rows *= F.greatest(column, F.lit(1))
    return (
        salted_join(
            conversations,
            users,
            USER_KEY,
            hot=find_hot_keys(events.filter(is_event_type(START)), USER_KEY),
        )
        .select(
            *CONVERSATION_KEY,
            "first_starts",
            "starts",
            *outcomes,
            merged_rows.alias("merged_rows"),
        )
        .filter(F.col("merged_rows") > 1)
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join keys whose repeated events cause fan-out in the feature merge, and the resulting row counts."""
    return merge_fanout(read_app_events(spark, data_dir))


def _count_sql(event_name: str, condition: str = _SAME_CONVERSATION_SQL) -> str:
    return f"(SELECT count(*) FROM app_events o WHERE o.event_name = '{event_name}' AND {condition})"


JOIN_FANOUT_AUDIT_SQL = f"""
SELECT *, first_starts * starts * starts * greatest(completions, 1) * greatest(experiments, 1)
              * greatest(subscriptions, 1) AS merged_rows
FROM (SELECT *, {_count_sql(FIRST_START, _SAME_USER_SQL)} AS first_starts, {_count_sql(START)} AS starts,
             {_count_sql(COMPLETION)} AS completions, {_count_sql(EXPERIMENT)} AS experiments,
             {_count_sql(SUBSCRIPTION)} AS subscriptions
      FROM (SELECT DISTINCT distinct_id, conversation_id FROM app_events WHERE event_name = '{START}') e)
WHERE merged_rows > 1
"""


def find_orphan_events(events: DataFrame) -> DataFrame:
    """Return completions, experiment assignments and subscriptions that have no matching start, with the reason."""
    columns = ["export_day", "event_name", "insert_id", *CONVERSATION_KEY]
    starts = events.filter(is_event_type(START))
    outcomes = events.filter(is_event_type(*OUTCOME_TYPES)).select(*columns)
    orphans = salted_join(
        outcomes,
        starts.select(*CONVERSATION_KEY).distinct(),
        CONVERSATION_KEY,
        "left_anti",
    )
    users_with_starts = starts.select(
        "distinct_id", F.lit(True).alias("ever_started")
    ).distinct()
    reason = (
        F.when(~has("distinct_id"), "no_user")
        .when(~has("conversation_id"), "no_conversation_id")
        .when(~has("ever_started"), "user_never_started")
        .otherwise("start_missing")
    )
    enriched_orphans = salted_join(
        orphans,
        users_with_starts,
        USER_KEY,
        "left",
        hot=find_hot_keys(outcomes, USER_KEY),
    )
    return enriched_orphans.select(*columns, reason.alias("reason"))


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events that are never exported because their conversation has no start event."""
    return find_orphan_events(read_app_events(spark, data_dir))


ORPHAN_EVENTS_SQL = f"""
SELECT export_day, event_name, insert_id, distinct_id, conversation_id,
       CASE WHEN distinct_id IS NULL THEN 'no_user' WHEN conversation_id IS NULL THEN 'no_conversation_id'
            WHEN {_count_sql(START, _SAME_USER_SQL)} = 0 THEN 'user_never_started' ELSE 'start_missing' END AS reason
FROM app_events e WHERE event_name IN {OUTCOME_TYPES} AND {_count_sql(START)} = 0
"""
