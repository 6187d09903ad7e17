"""Subscription revenue and last-touch attribution to conversations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import (
    COMPLETION,
    CONVERSATION_KEY,
    SUBSCRIPTION,
    USER_KEY,
    has,
    is_event_type,
)
from eventmill.functions.clock import DAY_S, add_seconds, elapsed_sql, seconds_between
from eventmill.operators.windows import with_running_aggregates
from eventmill.sources.tables import read_app_events

_PRICE_PATTERN = r"[0-9]{1,9}(\.[0-9]{1,2})?"
_ATTRIBUTION_WINDOW_S = 7 * DAY_S


def revenue_by_plan(events: DataFrame) -> DataFrame:
    """Aggregate purchases, buyers and exact revenue by currency, month and plan, with month and currency subtotals.

    Prices that do not match ``_PRICE_PATTERN`` (a plain decimal such as ``8.99``) are counted as ``unpriced``.
    """
    price = F.col("price")
    purchases = (
        events.filter(is_event_type(SUBSCRIPTION))
        .select(
            "insert_id", "distinct_id", "event_time", "currency", "frequency", price
        )
        .distinct()
        .withColumn("month", F.trunc(F.col("event_time").cast("date"), "month"))
        .withColumn(
            "amount",
            F.when(
                price.rlike(rf"\A{_PRICE_PATTERN}\z"), price.try_cast("decimal(18,2)")
            ),
        )
    )
    group_cols = ["currency", "month", "frequency"]
    level = (
        F.when(F.grouping("month") == 1, "currency")
        .when(F.grouping("frequency") == 1, "month")
        .otherwise("plan")
    )
    return (
        purchases.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(
            level.alias("level"),
            F.count("*").alias("purchases"),
            F.count_if(~has("amount")).alias("unpriced"),
            F.count_distinct("distinct_id").alias("buyers"),
            F.coalesce(F.sum("amount"), F.lit(0))
            .cast("decimal(28,2)")
            .alias("revenue"),
        )
        .select("level", *group_cols, "purchases", "unpriced", "buyers", "revenue")
    )


def subscription_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subscription purchases and revenue by currency, month and plan, never summing across currencies."""
    return revenue_by_plan(read_app_events(spark, data_dir))


SUBSCRIPTION_REVENUE_SQL = f"""
SELECT CASE grouping(month, frequency) WHEN 0 THEN 'plan' WHEN 1 THEN 'month' ELSE 'currency' END AS level,
       currency, month, frequency, count(*) AS purchases, count(*) - count(amount) AS unpriced,
       count(DISTINCT distinct_id) AS buyers, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM (SELECT DISTINCT insert_id, distinct_id, event_time, currency, frequency, price,
             date_trunc('month', event_time)::DATE AS month,
             CASE WHEN regexp_full_match(price, '{_PRICE_PATTERN}') THEN price::DECIMAL(18, 2) END AS amount
      FROM app_events WHERE event_name = '{SUBSCRIPTION}')
GROUP BY currency, ROLLUP (month, frequency)
"""


def attribute_subscriptions(events: DataFrame) -> DataFrame:
    """Attribute each subscription to the user's latest completed conversation in the preceding week, if any.

    This as-of join unions subscriptions and completions into one timeline and forward-fills the latest completion,
    which avoids joining each subscription to all of the user's completions.
    """
    subscriptions = (
        events.filter(is_event_type(SUBSCRIPTION) & has("distinct_id"))
        .select(
            "distinct_id",
            "event_time",
            "insert_id",
            F.lit(True).alias("is_subscription"),
        )
        .distinct()
    )
    completions = (
        events.filter(is_event_type(COMPLETION) & has(*CONVERSATION_KEY))
        .groupBy("distinct_id", "event_time")
        .agg(
            F.struct(
                "event_time", F.min("conversation_id").alias("conversation_id")
            ).alias("source")
        )
    )
    timeline = subscriptions.unionByName(completions, allowMissingColumns=True)
    in_attribution_window = F.col("event_time") <= add_seconds(
        "source.event_time", _ATTRIBUTION_WINDOW_S
    )
    return (
        with_running_aggregates(
            timeline,
            USER_KEY,
            ["event_time", F.asc_nulls_first("is_subscription")],
            maxima=["source"],
        )
        .filter("is_subscription")
        .withColumn("source", F.when(in_attribution_window, F.col("source")))
        .select(
            "distinct_id",
            "insert_id",
            F.col("event_time").alias("subscribed_at"),
            F.col("source.conversation_id").alias("source_conversation_id"),
            F.col("source.event_time").alias("completed_at"),
            seconds_between("source.event_time", "event_time").alias("wait_s"),
        )
    )


def subscription_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute subscriptions, including those without a conversation id, to the preceding conversation."""
    return attribute_subscriptions(read_app_events(spark, data_dir))


SUBSCRIPTION_ATTRIBUTION_SQL = f"""
SELECT s.*, c.conversation_id AS source_conversation_id, c.event_time AS completed_at,
       {elapsed_sql("c.event_time", "subscribed_at")} AS wait_s
FROM (SELECT DISTINCT distinct_id, insert_id, event_time AS subscribed_at
      FROM app_events WHERE event_name = '{SUBSCRIPTION}' AND distinct_id IS NOT NULL) s
LEFT JOIN (SELECT * FROM app_events WHERE event_name = '{COMPLETION}' AND conversation_id IS NOT NULL) c
       ON c.distinct_id = s.distinct_id AND c.event_time BETWEEN subscribed_at - INTERVAL 168 HOUR AND subscribed_at
QUALIFY row_number() OVER (PARTITION BY s.distinct_id, s.insert_id, subscribed_at
                           ORDER BY c.event_time DESC, c.conversation_id) = 1
"""
