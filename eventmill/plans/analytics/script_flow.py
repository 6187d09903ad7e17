"""Transition analysis for chat script units. A route is the ordered list of units in a completion event."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import (
    COMPLETION,
    CONVERSATION_KEY,
    SUBSCRIPTION,
    USER_KEY,
    has,
    is_event_type,
)
from eventmill.operators.joins import (
    ROWS_PER_SALT,
    find_hot_keys_from_counts,
    null_safe_join,
    salted_join,
)
from eventmill.operators.propagation import propagate
from eventmill.operators.windows import top_per_group
from eventmill.scratch import materialize
from eventmill.sources.tables import read_app_events

MOVES_PER_TASK = 250_000
MOVES_PER_SALT = 50_000


def extract_routes(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and the ``route`` of each completion, with null units removed."""
    return events.filter(is_event_type(COMPLETION)).select(
        *columns, F.array_compact("units_shown").alias("route")
    )


def explode_ngrams(*names: str) -> Column:
    """Explode ``route`` into one n-gram per position, with columns ``names``, padded with nulls past the end."""
    suffixes = [
        F.slice("route", start, F.array_size("route")).alias(name)
        for start, name in enumerate(names, 1)
    ]
    return F.inline(F.arrays_zip(*suffixes))


ROUTES_SQL = f"""
SELECT *, [unit FOR unit IN units_shown IF unit IS NOT NULL] AS route
FROM app_events WHERE event_name = '{COMPLETION}'
"""


def _partition_routes_by_user(events: DataFrame) -> DataFrame:
    """Repartition routes by ``distinct_id`` and ``salt``, targeting at most ``MOVES_PER_TASK`` transitions per task.

    Only hot keys are salted. Every other user has a null ``salt``, so their routes stay in one partition.
    """
    routes = extract_routes(events, "distinct_id")
    user_totals = materialize(
        routes.groupBy("distinct_id").agg(F.sum(F.array_size("route")).alias("moves"))
    )
    hot_keys = find_hot_keys_from_counts(
        user_totals, USER_KEY, F.col("moves") / MOVES_PER_SALT * ROWS_PER_SALT
    )
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), "route"), F.col("_salts"))
    salted = null_safe_join(routes, F.broadcast(hot_keys), USER_KEY, "left").select(
        "distinct_id", salt.alias("salt"), "route"
    )
    # AQE would size partitions by the compressed routes, which are far smaller than the exploded transitions.
    shuffle_partitions = int(
        events.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_transitions = user_totals.agg(F.sum("moves")).first()[0] or 0
    return salted.repartition(
        max(shuffle_partitions, num_transitions // MOVES_PER_TASK + 1),
        "distinct_id",
        "salt",
    )


def _count_transitions(events: DataFrame, with_users: bool = False) -> DataFrame:
    """Return materialized ``transitions`` counts between units. A null ``to_unit`` marks the end of a route.

    Counting distinct ``users`` requires one row per user and transition. The far fewer routes are partitioned by
    user before being exploded, which bounds those rows per task and means only salted users' rows are shuffled.
    """
    edge_cols = ("from_unit", "to_unit")
    if not with_users:
        transitions = extract_routes(events).select(explode_ngrams(*edge_cols))
        return materialize(
            transitions.groupBy(*edge_cols).agg(F.count("*").alias("transitions"))
        )
    transitions = _partition_routes_by_user(events).select(
        "distinct_id", "salt", explode_ngrams(*edge_cols)
    )
    per_user = transitions.groupBy("distinct_id", "salt", *edge_cols).count()
    user_id = F.col("distinct_id")
    is_salted = has("salt")
    num_users = F.count(F.when(~is_salted, user_id)) + F.count_distinct(
        F.when(is_salted, user_id)
    )
    return materialize(
        per_user.groupBy(*edge_cols).agg(
            F.sum("count").alias("transitions"), num_users.alias("users")
        )
    )


def _count_visits(transitions: DataFrame) -> DataFrame:
    return transitions.groupBy("from_unit").agg(F.sum("transitions").alias("visits"))


def _with_transition_probability(transitions: DataFrame) -> DataFrame:
    """Add ``probability``, each transition's share of all transitions from the same unit."""
    joined = transitions.join(_count_visits(transitions), "from_unit")
    return joined.select(
        *transitions.columns,
        (F.col("transitions") / F.col("visits")).alias("probability"),
    )


def transition_counts(events: DataFrame) -> DataFrame:
    """Return each transition's count, distinct users and probability. A null ``to_unit`` marks the end of a route."""
    return _with_transition_probability(_count_transitions(events, with_users=True))


def unit_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the transitions between chat script units, including where conversations end."""
    return transition_counts(read_app_events(spark, data_dir))


UNIT_TRANSITIONS_SQL = f"""
SELECT from_unit, to_unit, count(*) AS transitions, count(DISTINCT distinct_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_unit) AS probability
FROM (SELECT distinct_id, unnest(route) AS from_unit, unnest(route[2:]) AS to_unit FROM ({ROUTES_SQL}))
GROUP BY from_unit, to_unit
"""


def widest_sequences(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` sequences of three consecutive units per app version, ranked by distinct users."""
    unit_cols = ("unit_1", "unit_2", "unit_3")
    sequences = (
        extract_routes(events.filter(has("distinct_id")), "app_version", "distinct_id")
        .select("app_version", "distinct_id", explode_ngrams(*unit_cols))
        .filter(has("unit_3"))
        .groupBy("app_version", *unit_cols)
        .agg(
            F.count_distinct("distinct_id").alias("users"),
            F.count("*").alias("occurrences"),
        )
    )
    ranked = top_per_group(
        sequences,
        ["app_version"],
        [F.desc("users"), F.desc("occurrences"), *unit_cols],
        top_n,
    )
    return ranked.select("app_version", "place", *unit_cols, "users", "occurrences")


def top_unit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 20 three-unit sequences with the most users in each app version."""
    return widest_sequences(read_app_events(spark, data_dir))


TOP_UNIT_SEQUENCES_SQL = f"""
SELECT app_version, (row_number() OVER widest_first)::INT AS place, unit_1, unit_2, unit_3, users, occurrences
FROM (SELECT app_version, unit_1, unit_2, unit_3, count(DISTINCT distinct_id) AS users, count(*) AS occurrences
      FROM (SELECT app_version, distinct_id, unnest(route) AS unit_1, unnest(route[2:]) AS unit_2,
                   unnest(route[3:]) AS unit_3
            FROM ({ROUTES_SQL}))
      WHERE distinct_id IS NOT NULL AND unit_3 IS NOT NULL GROUP BY ALL)
WINDOW widest_first AS (PARTITION BY app_version ORDER BY users DESC, occurrences DESC, unit_1, unit_2, unit_3)
QUALIFY place <= 20
"""


def unit_page_rank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each unit's weighted PageRank over the transition graph.

    Random teleports and jumps from dangling nodes are both uniform over all units, so seeding each unit with 1
    and normalizing the scores to sum to 1 accounts for both.
    """
    transitions = _count_transitions(events)
    edges = _with_transition_probability(transitions.filter(has("to_unit"))).select(
        F.col("from_unit").alias("source"),
        F.col("to_unit").alias("target"),
        (damping * F.col("probability")).alias("weight"),
    )
    seeds = transitions.select(
        F.col("from_unit").alias("node"), F.lit(1.0).alias("seed")
    ).distinct()
    raw_scores = propagate(edges, seeds)
    score = F.col("value") / raw_scores.select(F.sum("value")).scalar()
    return raw_scores.select(F.col("node").alias("unit"), score.alias("score"))


def unit_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score chat script units by their PageRank centrality in the transition graph."""
    return unit_page_rank(read_app_events(spark, data_dir))


def subscription_probabilities(events: DataFrame, max_steps: int = 20) -> DataFrame:
    """Compute the probability, from each unit, of a conversation ending with a subscription within ``max_steps``.

    The script is modeled as a Markov chain with transition probabilities estimated from observed frequencies.
    """
    subscribed = (
        events.filter(is_event_type(SUBSCRIPTION) & has(*CONVERSATION_KEY))
        .select(*CONVERSATION_KEY)
        .distinct()
    )
    # Reduce each route to its last unit before joining with the subscriptions.
    last_unit = F.try_element_at("route", F.lit(-1)).alias("from_unit")
    exit_units = extract_routes(
        events.filter(has(*CONVERSATION_KEY)), *CONVERSATION_KEY
    ).select(*CONVERSATION_KEY, last_unit)
    conversions = (
        salted_join(exit_units, subscribed, CONVERSATION_KEY, "left_semi")
        .groupBy("from_unit")
        .count()
    )
    transitions = _count_transitions(events)
    visits = _count_visits(transitions)
    seeds = visits.join(conversions, "from_unit", "left").selectExpr(
        "from_unit AS node", "nvl(count, 0) / visits AS seed"
    )
    # Reverse the edges so that conversion probability propagates from each unit to its predecessors.
    edges = (
        _with_transition_probability(transitions)
        .filter(has("to_unit"))
        .selectExpr("to_unit AS source", "from_unit AS target", "probability AS weight")
    )
    probabilities = propagate(edges, seeds, max_steps - 1).toDF(
        "unit", "win_probability"
    )
    return visits.withColumnRenamed("from_unit", "unit").join(probabilities, "unit")


def unit_subscription_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a conversation ends with a subscription within 20 steps of each script unit."""
    return subscription_probabilities(read_app_events(spark, data_dir))
