"""Feature table with exactly one row per conversation. Events are deduplicated before the merge."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.errors import JobError
from eventmill.events import (
    COMPLETION,
    CONVERSATION_KEY,
    EVENT_TYPES,
    EXPERIMENT,
    FIRST_START,
    START,
    SUBSCRIPTION,
    USER_KEY,
    has,
    is_event_type,
    when_event_type,
)
from eventmill.functions.clock import (
    hours_between,
    parse_clock_text,
    parse_clock_text_sql,
    time_bucket,
)
from eventmill.functions.encoders import (
    NO_PATH,
    STANDARD_PATHS,
    mask_indicators,
    path_mask,
)
from eventmill.functions.ordering import sort_key
from eventmill.operators.joins import MAX_SALTS, find_hot_keys, null_safe_join
from eventmill.plans.features.conversations import (
    encode_values,
    export_layout_sql,
    is_exported,
)
from eventmill.plans.features.timing import (
    gap_sql,
    hourly_start_aggregates,
    gap_before_hour,
)
from eventmill.scratch import materialize, create_scratch_folder
from eventmill.sources.exports import LEADING_COLUMNS, TRAILING_COLUMNS
from eventmill.sources.tables import read_app_events, replace_table

FEATURE_KEY = ("distinct_id", "conversationid")


class DuplicateFeatureRows(JobError):
    """Raised when a (user, conversation) key is duplicated in a table where it must be unique."""


def event_facts(events: DataFrame) -> DataFrame:
    """Extract conversation facts from each event. First starts are user-level and get a null ``conversation_id``."""
    is_valid = (
        has("distinct_id")
        & is_event_type(*EVENT_TYPES)
        & (is_event_type(FIRST_START) | has("conversation_id"))
    )
    start_sort_key = sort_key(
        "event_time", "app_version", "conversation_index", "conversation_started_at"
    )
    return events.filter(is_valid).select(
        "distinct_id",
        F.when(~is_event_type(FIRST_START), F.col("conversation_id")).alias(
            "conversation_id"
        ),
        when_event_type(FIRST_START, sort_key("event_time", "local_time")).alias(
            "first_start"
        ),
        when_event_type(START, start_sort_key).alias("start"),
        when_event_type(EXPERIMENT, sort_key("event_time", "ab_value")).alias(
            "experiment"
        ),
        when_event_type(SUBSCRIPTION, sort_key("event_time", "frequency")).alias(
            "subscription"
        ),
        when_event_type(COMPLETION, path_mask("paths_completed")).alias("path_mask"),
    )


def reduce_facts(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per conversation, plus one per user for first starts.

    Keeps the earliest event of each type, breaking ties by the smallest values, and unions the paths of all
    completions. The aggregation is associative and commutative, so it can be applied incrementally in any order.
    """
    earliest = [
        F.min(name).alias(name)
        for name in ("first_start", "start", "experiment", "subscription")
    ]
    return facts.groupBy(*CONVERSATION_KEY).agg(
        *earliest, F.bit_or("path_mask").alias("path_mask")
    )


def _add_user_features(facts: DataFrame) -> DataFrame:
    """Return the starts in reduced ``facts`` with the user's ``first_start`` and ``num_convo``.

    Also adds ``pause``, the hours since the user's previous start.
    """
    user_window = Window.partitionBy("distinct_id").orderBy(
        "started_at", "conversation_id"
    )
    unbounded_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        facts.withColumn(
            "started_at", parse_clock_text("start.conversation_started_at")
        )
        .withColumns(
            {
                "first_start": F.min("first_start").over(unbounded_window),
                "num_convo": F.count("start").over(unbounded_window),
                "pause": hours_between(
                    F.lag("started_at").over(user_window), "started_at"
                ),
            }
        )
        .filter(has("start", "first_start"))
    )


def _add_user_features_skewed(facts: DataFrame) -> DataFrame:
    """Compute the same result as ``_add_user_features`` for skewed users with too many rows for one task.

    User-level features are computed from one summary per user and hour, then joined back on both keys, which
    distributes a skewed user across many tasks. ``facts`` should be materialized, since it is read twice.
    """
    bucket_keys = ["distinct_id", "hour", "salt"]
    bucketed = (
        facts.filter(has("start") | has("first_start"))
        .withColumn("started_at", parse_clock_text("start.conversation_started_at"))
        .withColumn("hour", time_bucket("started_at"))
        # Starts without a valid timestamp have no hour bucket, so salt them by conversation ID.
        .withColumn(
            "salt",
            F.when(
                ~has("started_at"), F.pmod(F.hash("conversation_id"), F.lit(MAX_SALTS))
            ),
        )
    )
    user_window = Window.partitionBy("distinct_id")
    summaries = (
        bucketed.groupBy(*bucket_keys)
        .agg(
            *hourly_start_aggregates(),
            F.count("start").alias("starts"),
            F.min("first_start").alias("first_start"),
        )
        .select(
            *bucket_keys,
            F.col("first.conversation_id").alias("opener"),
            gap_before_hour(USER_KEY).alias("pause"),
            F.sum("starts").over(user_window).alias("num_convo"),
            F.min("first_start").over(user_window).alias("first_start"),
        )
        .filter(has("first_start"))
    )
    gap_hours = F.when(F.col("conversation_id") == F.col("opener"), F.col("pause"))
    starts = null_safe_join(
        bucketed.filter(has("start")).drop("first_start"), summaries, bucket_keys
    )
    return starts.withColumn("pause", gap_hours).drop("hour", "salt", "opener")


def build_candidate_features(
    facts: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Build a feature row with an ``exported`` flag for each started conversation of a user with a first start.

    ``facts`` need not be reduced, but should be cheap to rescan. The aggregation and the window functions share one
    shuffle by user. Only skewed users need the extra shuffles that distribute them across many tasks.
    If given, ``users`` restricts the result to those users within that same shuffle.
    """

    def filter_users(df: DataFrame) -> DataFrame:
        return df if users is None else df.join(users, "distinct_id", "left_semi")

    hot_keys = materialize(find_hot_keys(facts, USER_KEY))
    unskewed_facts = filter_users(
        facts.join(F.broadcast(hot_keys), "distinct_id", "left_anti")
    ).repartition("distinct_id")
    skewed_facts = facts.join(
        F.broadcast(filter_users(hot_keys)), "distinct_id", "left_semi"
    )
    unskewed_starts = _add_user_features(reduce_facts(unskewed_facts))
    skewed_starts = _add_user_features_skewed(materialize(reduce_facts(skewed_facts)))
    merged = unskewed_starts.unionByName(skewed_starts).select(
        "distinct_id",
        F.col("conversation_id").alias("conversationid"),
        F.col("start.app_version").alias("app_versionconsta"),
        F.col("start.conversation_index").alias("conversationindexconsta"),
        F.col("start.conversation_started_at").alias("conversationstartedatconsta"),
        F.col("experiment.ab_value").alias("valueabonbvoi"),
        F.col("first_start.local_time").alias("datelocaltimecomfirsta"),
        F.col("subscription.frequency").alias("frequencysubcon"),
        F.coalesce("path_mask", F.lit(1 << STANDARD_PATHS.index(NO_PATH))).alias(
            "path_mask"
        ),
        "num_convo",
        F.when(has("started_at"), F.coalesce("pause", F.lit(0))).alias(
            "hours_since_last"
        ),
    )
    return (
        merged.withColumn("exported", is_exported())
        .transform(encode_values)
        .select(
            *LEADING_COLUMNS,
            *mask_indicators("path_mask"),
            *TRAILING_COLUMNS,
            "exported",
        )
    )


def build_feature_table(events: DataFrame) -> DataFrame:
    """Build one row of export columns per conversation from all ``events``."""
    return (
        build_candidate_features(event_facts(events))
        .filter("exported")
        .drop("exported")
    )


def require_unique_conversations(features: DataFrame) -> None:
    """Raise if a (user, conversation) key is duplicated. The wide keys are shuffled only if their hashes repeat."""
    if (
        features.groupBy(F.xxhash64(*FEATURE_KEY))
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return
    if (
        duplicate := features.groupBy(*FEATURE_KEY)
        .count()
        .filter(F.col("count") > 1)
        .first()
    ):
        raise DuplicateFeatureRows(
            f"Conversation {duplicate.conversationid} of user {duplicate.distinct_id} has {duplicate['count']} rows."
        )


def write_feature_table(features: DataFrame, folder: str) -> DataFrame:
    """Write and validate the rows, then replace the table in ``folder``. On failure the table is unchanged."""
    return replace_table(features, folder, check=require_unique_conversations)


def deduplicated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and return the feature table for the event history, with one row per conversation."""
    features = build_feature_table(read_app_events(spark, data_dir))
    return write_feature_table(
        features, f"{create_scratch_folder(spark, 'features')}/table"
    )


def _earliest_sql(event_name: str, keys: str, values: str) -> str:
    return f"""
    SELECT {keys}, {values} FROM app_events
    WHERE event_name = '{event_name}' AND {" AND ".join(f"{key} IS NOT NULL" for key in keys.split(","))}
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY event_time, {values}) = 1
    """


_KEYS = ", ".join(CONVERSATION_KEY)

DEDUPLICATED_FEATURES_SQL = f"""
WITH starts AS (
    SELECT *, {parse_clock_text_sql("conversation_started_at")} AS started_at
    FROM ({_earliest_sql(START, _KEYS, "app_version, conversation_index, conversation_started_at")})
), gaps AS (
    SELECT *, count(*) OVER (PARTITION BY distinct_id) AS num_convo, {gap_sql()} AS hours_since_last FROM starts
), completions AS (
    SELECT {_KEYS}, flatten(list(paths_completed)) AS pathscompletedconcom
    FROM app_events WHERE event_name = '{COMPLETION}' AND paths_completed IS NOT NULL GROUP BY ALL
), merged AS (
    SELECT distinct_id, conversation_id AS conversationid, app_version AS app_versionconsta,
           conversation_index AS conversationindexconsta, conversation_started_at AS conversationstartedatconsta,
           ab_value AS valueabonbvoi, local_time AS datelocaltimecomfirsta, frequency AS frequencysubcon,
           pathscompletedconcom, num_convo, hours_since_last
    FROM gaps
    JOIN ({_earliest_sql(FIRST_START, "distinct_id", "local_time")}) USING (distinct_id)
    LEFT JOIN completions USING ({_KEYS})
    LEFT JOIN ({_earliest_sql(EXPERIMENT, _KEYS, "ab_value")}) USING ({_KEYS})
    LEFT JOIN ({_earliest_sql(SUBSCRIPTION, _KEYS, "frequency")}) USING ({_KEYS})
)
{export_layout_sql("merged")}
"""
