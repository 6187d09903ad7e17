"""Predict a user's conversation count and subscription probability from their first-day activity."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.errors import JobError
from eventmill.events import (
    COMPLETION,
    EXPERIMENT,
    START,
    SUBSCRIPTION,
    USER_KEY,
    has,
    is_event_type,
    when_event_type,
    get_user_first_starts,
)
from eventmill.functions.clock import DAY_S, HOUR_S, add_seconds, seconds_between
from eventmill.functions.encoders import NO_VOICE, WITH_VOICE, indicator
from eventmill.operators.joins import salted_join
from eventmill.plans.models.holdout import is_held_out
from eventmill.scratch import materialize, create_scratch_folder
from eventmill.sources.tables import read_app_events

# Task completion order adds floating-point noise to a fitted model, so scores are rounded for reproducibility.
_SCORE_DIGITS = 6


def first_day_features(events: DataFrame) -> DataFrame:
    """Build a ``features`` vector for each user with a first start, using their events up to 24 hours after it.

    Subscription events are excluded to avoid label leakage when predicting subscriptions.
    """

    def clipped_log1p(value: Column) -> Column:
        return F.log1p(F.greatest(value, F.lit(0)))

    def scale_mood(column: str) -> Column:
        return when_event_type(
            COMPLETION, F.when(F.col(column).between(-100, 100), F.col(column) / 100)
        )

    activity = events.filter(has("distinct_id") & ~is_event_type(SUBSCRIPTION)).select(
        "distinct_id",
        "event_name",
        "event_time",
        when_event_type(START, "conversation_id").alias("started"),
        when_event_type(EXPERIMENT, "ab_value").alias("arm"),
        when_event_type(COMPLETION, clipped_log1p(F.col("duration_s"))).alias(
            "duration"
        ),
        when_event_type(
            COMPLETION, clipped_log1p(F.array_size("paths_completed"))
        ).alias("paths"),
        scale_mood("emotion_before_scaled").alias("mood"),
        (
            scale_mood("emotion_after_scaled") - scale_mood("emotion_before_scaled")
        ).alias("mood_change"),
    )
    features = [
        clipped_log1p(F.count_distinct("started")),
        clipped_log1p(F.count_if(is_event_type(COMPLETION))),
        clipped_log1p(
            seconds_between(F.min("entered_at"), F.max("event_time")) / HOUR_S
        ),
        *(F.max(indicator(F.col("arm") == arm)) for arm in (WITH_VOICE, NO_VOICE)),
        *(
            F.coalesce(F.avg(name), F.lit(0))
            for name in ("duration", "paths", "mood", "mood_change")
        ),
    ]
    return (
        salted_join(activity, get_user_first_starts(events), USER_KEY)
        .filter(F.col("event_time") < add_seconds("entered_at", DAY_S))
        .groupBy("distinct_id")
        .agg(array_to_vector(F.array(*features)).alias("features"))
    )


def labelled_users(events: DataFrame) -> DataFrame:
    """Materialize ``first_day_features`` with a ``held_out`` flag and the ``num_convo`` and ``subscribed`` labels."""
    labels = (
        events.filter(has("distinct_id") & is_event_type(START, SUBSCRIPTION))
        .groupBy("distinct_id")
        .agg(
            F.count_distinct(when_event_type(START, "conversation_id")).alias(
                "num_convo"
            ),
            F.bool_or(is_event_type(SUBSCRIPTION)).alias("subscribed"),
        )
    )
    users = first_day_features(events).join(labels, "distinct_id", "left")
    return materialize(
        users.fillna({"num_convo": 0, "subscribed": False}).withColumn(
            "held_out", is_held_out()
        )
    )


def _training_examples(users: DataFrame, label: Column) -> DataFrame:
    examples = users.filter(~F.col("held_out")).select("features", label.alias("label"))
    if examples.isEmpty():
        raise JobError(
            "There is nothing to learn from: no user outside the held-out ones has a first start."
        )
    return examples


def train_conversation_model(users: DataFrame, path: str) -> None:
    """Fit a ridge regression and save it to a new ``path``. Counts are long-tailed, so the label is log-transformed."""
    examples = _training_examples(users, F.log1p("num_convo"))
    LinearRegression(solver="normal", regParam=0.01).fit(examples).save(path)


def score_conversations(users: DataFrame, path: str) -> DataFrame:
    """Add the ``predicted`` conversation count using the model saved at ``path``."""
    predicted_count = F.greatest(F.expm1("prediction"), F.lit(0.0))
    scored = LinearRegressionModel.load(path).transform(users)
    return scored.select(
        *users.columns, F.round(predicted_count, _SCORE_DIGITS).alias("predicted")
    )


def predict_num_convo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's total conversation count and the count predicted from their first day."""
    users = labelled_users(read_app_events(spark, data_dir))
    model_path = f"{create_scratch_folder(spark, 'model')}/conversations"
    train_conversation_model(users, model_path)
    return score_conversations(users, model_path).select(
        "distinct_id", "held_out", "num_convo", "predicted"
    )


def train_subscription_model(users: DataFrame, path: str) -> None:
    """Fit a logistic regression and save it to a new ``path``. Classes are unweighted to preserve calibration."""
    examples = _training_examples(users, F.col("subscribed").cast("double"))
    LogisticRegression(family="binomial", regParam=0.01).fit(examples).save(path)


def score_subscriptions(users: DataFrame, path: str) -> DataFrame:
    """Add the subscription ``probability`` using the model saved at ``path``."""
    probability = vector_to_array(F.col("probability"))[1]
    scored = LogisticRegressionModel.load(path).transform(users)
    return scored.select(
        *users.columns, F.round(probability, _SCORE_DIGITS).alias("probability")
    )


def predict_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each user subscribed and the probability predicted from their first day."""
    users = labelled_users(read_app_events(spark, data_dir))
    model_path = f"{create_scratch_folder(spark, 'model')}/subscriptions"
    train_subscription_model(users, model_path)
    return score_subscriptions(users, model_path).select(
        "distinct_id", "held_out", "subscribed", "probability"
    )
