"""Onboarding A/B test: the effect of a voice introduction on conversation counts and subscription rates."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import (
    COMPLETION,
    START,
    SUBSCRIPTION,
    has,
    is_event_type,
    when_event_type,
)
from eventmill.functions.encoders import (
    ARM_CODES,
    NO_VOICE,
    WITH_VOICE,
    encode_arm,
    encode_arm_sql,
)
from eventmill.plans.features.users import USER_ARMS_SQL, user_experiment_arms
from eventmill.scratch import materialize
from eventmill.sources.tables import read_app_events, create_small_dataframe


def participant_outcomes(events: DataFrame) -> DataFrame:
    """Return each participant's ``ab_value``, ``num_convo``, and ``completed`` and ``subscribed`` flags."""
    outcomes = (
        events.filter(
            is_event_type(START, COMPLETION, SUBSCRIPTION) & has("distinct_id")
        )
        .groupBy("distinct_id")
        .agg(
            F.count_distinct(when_event_type(START, "conversation_id")).alias(
                "num_convo"
            ),
            F.bool_or(is_event_type(COMPLETION)).alias("completed"),
            F.bool_or(is_event_type(SUBSCRIPTION)).alias("subscribed"),
        )
    )
    participants = user_experiment_arms(events).join(outcomes, "distinct_id", "left")
    return participants.fillna(
        {"num_convo": 0, "completed": False, "subscribed": False}
    )


def compare_arms(events: DataFrame) -> DataFrame:
    """Compute each arm's conversations per user, subscription rate and Welch's t against the no-voice control."""
    arm_stats = materialize(
        participant_outcomes(events)
        .groupBy(encode_arm(F.col("ab_value")).alias("arm"))
        .agg(
            F.count("*").alias("users"),
            F.avg("num_convo").alias("mean_convo"),
            F.var_samp("num_convo").alias("var_convo"),
            F.avg(F.col("subscribed").cast("int")).alias("subscription_rate"),
        )
    )
    is_control = F.col("arm") == ARM_CODES[NO_VOICE]
    mean = F.col("mean_convo")
    variance_of_mean = F.col("var_convo") / F.col("users")
    control = arm_stats.filter(is_control)
    welch_t = F.try_divide(
        mean - control.select(mean).scalar(),
        F.sqrt(variance_of_mean + control.select(variance_of_mean).scalar()),
    )
    return arm_stats.withColumn("welch_t", F.when(~is_control, welch_t))


def voice_experiment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the voice experiment's arms by conversations per user and subscription rate."""
    return compare_arms(read_app_events(spark, data_dir))


VOICE_EXPERIMENT_OUTCOMES_SQL = f"""
WITH participants AS (
    SELECT {encode_arm_sql("a.ab_value")} AS arm, bool_or(event_name = '{SUBSCRIPTION}') AS subscribed,
           count(DISTINCT conversation_id) FILTER (event_name = '{START}') AS num_convo
    FROM ({USER_ARMS_SQL}) a JOIN app_events USING (distinct_id) GROUP BY distinct_id, a.ab_value
), arms AS (
    SELECT arm, count(*) AS users, avg(num_convo) AS mean_convo, var_samp(num_convo) AS var_convo,
           avg(subscribed::INT) AS subscription_rate
    FROM participants GROUP BY arm
)
SELECT a.*, (a.mean_convo - c.mean_convo) / nullif(sqrt(a.var_convo / a.users + c.var_convo / c.users), 0) AS welch_t
FROM arms a LEFT JOIN arms c ON c.arm = '2' AND a.arm <> '2'
"""


def bootstrap_effects(
    events: DataFrame, num_resamples: int = 20_000, seed: int = 0
) -> DataFrame:
    """Compute each binary metric's rate difference (voice minus no voice) and 95% percentile bootstrap interval.

    Sampling n users with replacement from an arm with success rate p gives a Binomial(n, p) number of successes.
    Spark therefore aggregates each arm to counts, and the resamples are drawn from those. This is equivalent to
    a user-level bootstrap but avoids thousands of passes over the data.
    """
    metrics = {
        "completed": "completed",
        "returned": F.col("num_convo") >= 2,
        "subscribed": "subscribed",
    }
    counts = (
        participant_outcomes(events)
        .filter(F.col("ab_value").isin(WITH_VOICE, NO_VOICE))
        .groupBy("ab_value")
        .agg(
            F.count("*").alias("users"),
            *(F.count_if(condition).alias(name) for name, condition in metrics.items()),
        )
    )
    counts_by_arm = {row.ab_value: row for row in counts.collect()}
    arm_sizes = [
        counts_by_arm[arm].users if arm in counts_by_arm else 0
        for arm in (WITH_VOICE, NO_VOICE)
    ]
    rng = np.random.default_rng(seed)

    def estimate_effect(metric: str) -> list[float | None]:
        if 0 in arm_sizes:
            return [None, None, None]
        rates = (
            np.array(
                [counts_by_arm[WITH_VOICE][metric], counts_by_arm[NO_VOICE][metric]]
            )
            / arm_sizes
        )
        resampled_rates = rng.binomial(arm_sizes, rates, (num_resamples, 2)) / arm_sizes
        return [
            rates[0] - rates[1],
            *np.quantile(resampled_rates[:, 0] - resampled_rates[:, 1], [0.025, 0.975]),
        ]

    return create_small_dataframe(
        events.sparkSession,
        [(metric, *arm_sizes, *estimate_effect(metric)) for metric in metrics],
        "metric string, users_voice long, users_no_voice long, effect double, ci_low double, ci_high double",
    )


def experiment_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the effect of voice on completion, return and subscription rates."""
    return bootstrap_effects(read_app_events(spark, data_dir))
