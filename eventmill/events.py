"""Chat app event types and the small derived tables used by most jobs."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of the five events used to build features, exactly as the app emits them.
FIRST_START = "Company First Start"
START = "Conversation Started"
COMPLETION = "Conversation Completed"
EXPERIMENT = "A/B - Onboard - Voice"
SUBSCRIPTION = "Subscription Confirmed"
EVENT_TYPES = (FIRST_START, START, COMPLETION, EXPERIMENT, SUBSCRIPTION)

USER_KEY = ("distinct_id",)
CONVERSATION_KEY = ("distinct_id", "conversation_id")


def is_event_type(*names: str) -> Column:
    """Return true where ``event_name`` exactly matches one of ``names``."""
    return F.col("event_name").isin(*names)


def has(*columns: str) -> Column:
    """Return true where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def when_event_type(name: str, value: Column | str) -> Column:
    """Return ``value`` for events named ``name`` and null otherwise, for conditional aggregation."""
    return F.when(
        is_event_type(name), F.col(value) if isinstance(value, str) else value
    )


def get_user_first_starts(events: DataFrame) -> DataFrame:
    """Return each user's earliest first-start time as ``entered_at``, excluding null user IDs."""
    return (
        events.filter(is_event_type(FIRST_START) & has("distinct_id"))
        .groupBy("distinct_id")
        .agg(F.min("event_time").alias("entered_at"))
    )


def get_conversation_starts(events: DataFrame) -> DataFrame:
    """Return each conversation's earliest start time as ``began_at``, excluding null keys."""
    return (
        events.filter(is_event_type(START) & has(*CONVERSATION_KEY))
        .groupBy(*CONVERSATION_KEY)
        .agg(F.min("event_time").alias("began_at"))
    )


CONVERSATION_STARTS_SQL = f"""
SELECT distinct_id, conversation_id, min(event_time) AS began_at
FROM app_events
WHERE event_name = '{START}' AND distinct_id IS NOT NULL AND conversation_id IS NOT NULL
GROUP BY ALL
"""
