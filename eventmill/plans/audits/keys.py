"""Key audits: conversation index integrity and hot key detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.events import CONVERSATION_KEY, START, USER_KEY, has, is_event_type
from eventmill.operators.windows import with_lag
from eventmill.sources.tables import read_app_events

_COUNTERS_PER_COLUMN = 16_384


def audit_conversation_index(events: DataFrame) -> DataFrame:
    """Count missing values, reused values and resets in each user's app-assigned conversation index."""
    conversations = (
        events.filter(
            is_event_type(START) & has(*CONVERSATION_KEY, "conversation_index")
        )
        .groupBy(*CONVERSATION_KEY)
        .agg(
            F.min("conversation_index").alias("index"),
            F.min("event_time").alias("began_at"),
        )
    )
    lagged = with_lag(conversations, USER_KEY, ["began_at", "index"], "index")
    index_counts = lagged.groupBy("distinct_id", "index").agg(
        F.count("*").alias("conversations"),
        F.count_if(F.col("index") < F.col("previous_index")).alias("resets"),
    )
    return index_counts.groupBy("distinct_id").agg(
        F.sum("conversations").alias("conversations"),
        F.min("index").alias("min_index"),
        F.max("index").alias("max_index"),
        F.try_subtract(F.max("index") - (F.count("*") - 1), F.min("index")).alias(
            "missing_indexes"
        ),
        F.count_if(F.col("conversations") > 1).alias("reused_indexes"),
        F.sum("resets").alias("resets"),
    )


def conversation_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the app's conversation index to find users with missing start events or counter resets."""
    return audit_conversation_index(read_app_events(spark, data_dir))


CONVERSATION_INDEX_AUDIT_SQL = f"""
SELECT distinct_id, count(*) AS conversations, min(n) AS min_index, max(n) AS max_index,
       max(n) - min(n) + 1 - count(DISTINCT n) AS missing_indexes,
       count(DISTINCT n) FILTER (uses > 1) AS reused_indexes, count(*) FILTER (n < previous) AS resets
FROM (SELECT *, lag(n) OVER (PARTITION BY distinct_id ORDER BY began_at, n) AS previous,
             count(*) OVER (PARTITION BY distinct_id, n) AS uses
      FROM (SELECT distinct_id, min(conversation_index) AS n, min(event_time) AS began_at FROM app_events
            WHERE event_name = '{START}' AND distinct_id IS NOT NULL AND conversation_id IS NOT NULL
              AND conversation_index IS NOT NULL
            GROUP BY distinct_id, conversation_id))
GROUP BY distinct_id
"""


def frequent_values(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 500
) -> DataFrame:
    """Return the values that account for at least ``1 / inverse_support`` of each column's non-null rows.

    Counting every ID would shuffle nearly the whole column, so the first pass counts hash buckets instead. A
    frequent value must fall in a frequent bucket, so the second pass counts only values in those buckets. Each
    column has at most ``inverse_support`` of them, which bounds the broadcast size. The final counts are exact.
    """

    def is_frequent(count_column: str) -> Column:
        return F.col(count_column) * inverse_support >= F.col("total_rows")

    values = (
        df.unpivot([], list(columns), "key_column", "key_value")
        .filter(has("key_value"))
        .withColumn(
            "bucket", F.pmod(F.xxhash64("key_value"), F.lit(_COUNTERS_PER_COLUMN))
        )
    )
    frequent_buckets = (
        values.groupBy("key_column", "bucket")
        .count()
        .withColumn("total_rows", F.sum("count").over(Window.partitionBy("key_column")))
        .filter(is_frequent("count"))
    )
    return (
        values.join(F.broadcast(frequent_buckets), ["key_column", "bucket"])
        .groupBy("key_column", "key_value", "total_rows")
        .agg(F.count("*").alias("approx_rows"))
        .filter(is_frequent("approx_rows"))
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user, device and conversation IDs in at least 0.2% of non-null rows, such as shared or test accounts."""
    return frequent_values(
        read_app_events(spark, data_dir),
        ["distinct_id", "device_id", "conversation_id"],
    )


HOT_KEYS_SQL = """
SELECT key_column, key_value, (sum(count(*)) OVER (PARTITION BY key_column))::BIGINT AS total_rows,
       count(*) AS approx_rows
FROM (SELECT distinct_id, device_id, conversation_id FROM app_events)
     UNPIVOT (key_value FOR key_column IN (distinct_id, device_id, conversation_id))
GROUP BY key_column, key_value
QUALIFY approx_rows * 500 >= total_rows
"""
