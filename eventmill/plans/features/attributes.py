"""SCD Type 2 history of each user's app version, country and device, for point-in-time joins with events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import USER_KEY, has
from eventmill.operators.windows import with_lag, with_running_aggregates
from eventmill.scratch import materialize
from eventmill.sources.tables import read_app_events

ATTRIBUTES = ("app_version", "country_code", "device_id")


def attribute_periods(events: DataFrame) -> DataFrame:
    """Return numbered validity periods ``[valid_from, valid_to)`` of unchanged attributes for each non-null user.

    Attributes are forward-filled until a new value is reported. Ties on event time take the maximum value.
    The current period has a null ``valid_to``.
    """
    time = F.col("event_time")
    # The running maximum of a (time, value) struct gives the most recently reported value.
    aggs = [
        F.when(F.count(name) > 0, F.struct(time, F.max(name).alias("value"))).alias(
            name
        )
        for name in ATTRIBUTES
    ]
    updates = events.filter(has("distinct_id")).groupBy("distinct_id", time).agg(*aggs)
    states = with_running_aggregates(
        updates, USER_KEY, [time], maxima=ATTRIBUTES
    ).select(
        "distinct_id",
        time,
        F.struct(*(F.col(f"{name}.value").alias(name) for name in ATTRIBUTES)).alias(
            "state"
        ),
    )
    changes = with_lag(states, USER_KEY, [time], "state").filter(
        "state IS DISTINCT FROM previous_state"
    )
    period_starts = changes.select(
        "distinct_id", F.lit(1).alias("period"), time.alias("valid_from"), "state.*"
    )
    periods = materialize(
        with_running_aggregates(
            period_starts, USER_KEY, ["valid_from"], sums=["period"]
        )
    )
    period_ends = periods.selectExpr(
        "distinct_id", "period - 1 AS period", "valid_from AS valid_to"
    )
    history = periods.join(period_ends, ["distinct_id", "period"], "left")
    return history.select(
        "distinct_id", "period", "valid_from", "valid_to", *ATTRIBUTES
    )


def user_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's validity periods for app version, country and device over the full event history."""
    return attribute_periods(read_app_events(spark, data_dir))


USER_ATTRIBUTE_HISTORY_SQL = f"""
WITH states AS (
    SELECT distinct_id, event_time,
           [{", ".join(f"last_value(max({name}) IGNORE NULLS) OVER so_far" for name in ATTRIBUTES)}] AS state
    FROM app_events WHERE distinct_id IS NOT NULL GROUP BY distinct_id, event_time
    WINDOW so_far AS (PARTITION BY distinct_id ORDER BY event_time)
), changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY distinct_id ORDER BY event_time)
)
SELECT distinct_id, row_number() OVER in_order AS period, event_time AS valid_from,
       lead(event_time) OVER in_order AS valid_to,
       {", ".join(f"state[{number}] AS {name}" for number, name in enumerate(ATTRIBUTES, 1))}
FROM changes WINDOW in_order AS (PARTITION BY distinct_id ORDER BY event_time)
"""
