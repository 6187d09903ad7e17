"""Recommend paths based on what users with similar initial paths adopted later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import COMPLETION, has, is_event_type
from eventmill.functions.encoders import path_name
from eventmill.operators.joins import find_hot_keys_from_counts, salted_join
from eventmill.operators.windows import top_per_group, with_row_number
from eventmill.plans.models.holdout import is_held_out
from eventmill.scratch import materialize
from eventmill.sources.tables import read_app_events

# Smoothing pseudo-count: shrinks small-sample rates towards the overall rate by adding this many average users.
_PRIOR_USERS = 10


def build_path_histories(events: DataFrame) -> DataFrame:
    """Build the path history of each user with completions.

    ``opening`` holds the paths of the earliest completion, and ``adopted`` those added later if the user ``returned``.
    For holdout users, all later activity is masked. Both arrays are bounded by the size of the path vocabulary.
    """
    user_paths = (
        events.filter(is_event_type(COMPLETION) & has("distinct_id"))
        .select(
            "distinct_id",
            "event_time",
            F.explode_outer("paths_completed").alias("label"),
        )
        .groupBy("distinct_id", path_name(F.col("label")).alias("path"))
        .agg(
            F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at")
        )
    )
    users = user_paths.groupBy("distinct_id").agg(
        F.min("first_at").alias("opened_at"),
        ((F.max("last_at") > F.min("first_at")) & ~is_held_out()).alias("returned"),
        F.collect_list(F.when(has("path"), F.struct("path", "first_at"))).alias(
            "tried"
        ),
    )
    initial_paths = F.filter("tried", lambda path: path.first_at == F.col("opened_at"))
    adopted_paths = F.filter(
        "tried", lambda path: F.col("returned") & (path.first_at > F.col("opened_at"))
    )
    return users.select(
        "distinct_id",
        F.sort_array(initial_paths["path"]).alias("opening"),
        F.sort_array(adopted_paths["path"]).alias("adopted"),
        "returned",
    )


def adoption_rates(profiles: DataFrame) -> DataFrame:
    """Compute each path's smoothed adoption ``rate`` among returning users who did not start with it."""
    returning_users = F.when(F.col("returned"), F.col("users")).otherwise(0)
    total_returning = profiles.agg(F.sum(returning_users)).scalar()
    is_initial = F.col("at") < F.size("opening")
    rate = (F.col("holders") - F.col("openers") + 0.5) / (
        total_returning - F.col("openers") + 1
    )
    return (
        profiles.select("*", F.posexplode("known").alias("at", "path"))
        .groupBy("path")
        .agg(
            F.sum(returning_users * is_initial.cast("int")).alias("openers"),
            F.sum(returning_users).alias("holders"),
        )
        .select("path", "openers", rate.alias("rate"))
    )


def cue_effects(profiles: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute the ``shift`` in adoption rate of each co-occurring ``path``, given an initial path (``cue``)."""
    is_initial = (F.col("at") < F.size("opening")).cast("int")
    cooccurrences = materialize(
        profiles.filter("returned")
        .select("*", F.explode("opening").alias("cue"))
        .select("*", F.posexplode("known").alias("at", "path"))
        .groupBy("cue", "path")
        .agg(
            F.sum(F.col("users") * is_initial).alias("had"),
            F.sum("users").alias("have"),
        )
    )
    pair_stats = cooccurrences.join(rates.drop("openers"), "path").join(
        rates.selectExpr("path AS cue", "openers"), "cue"
    )
    conditional_rate = F.expr(
        f"(have - had + {_PRIOR_USERS} * rate) / (openers - had + {_PRIOR_USERS})"
    )
    return pair_stats.select(
        "cue", "path", "rate", (conditional_rate - F.col("rate")).alias("shift")
    )


def suggest_paths(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` new paths each user with completions is most likely to adopt, ranked by ``place``.

    Identical histories are scored once. Candidates are the paths affected by a user's cues (initial paths), plus
    enough globally popular paths to leave ``top_n`` that are new to the user and have no negative shift from any cue.
    """
    profile_hash = F.md5(F.to_json(F.struct("opening", "adopted", "returned")))
    histories = materialize(
        build_path_histories(events).withColumn("profile", profile_hash)
    )
    profiles = histories.groupBy("profile", "opening", "adopted", "returned").agg(
        F.count("*").alias("users")
    )
    profiles = materialize(profiles.withColumn("known", F.concat("opening", "adopted")))
    rates = materialize(
        with_row_number(
            adoption_rates(profiles), keys=[], order=[F.desc("rate"), "path"]
        )
    )

    cues = profiles.select("profile", F.explode("opening").alias("cue"))
    cue_candidates = salted_join(cues, cue_effects(profiles, rates), ["cue"])
    demoted_counts = (
        cue_candidates.filter(F.col("shift") < 0)
        .groupBy("profile")
        .agg(F.count_distinct("path").alias("lowered"))
    )
    positions = F.explode(
        F.sequence(
            F.lit(1).cast("long"), F.size("known") + F.zeroifnull("lowered") + top_n
        )
    )
    candidate_ranks = profiles.join(demoted_counts, "profile", "left").select(
        "profile", positions.alias("position")
    )
    popular_candidates = salted_join(materialize(candidate_ranks), rates, ["position"])
    scores = (
        popular_candidates.selectExpr("profile", "path", "rate", "0D AS shift")
        .unionByName(cue_candidates.select("profile", "path", "rate", "shift"))
        .groupBy("profile", "path")
        # Round off floating-point noise so that ties, broken by path name, do not depend on summation order.
        .agg(F.round(F.max("rate") + F.sum("shift"), 12).alias("score"))
        .join(
            profiles.select("profile", F.explode("known").alias("path")),
            ["profile", "path"],
            "left_anti",
        )
    )
    top_paths = top_per_group(scores, ["profile"], [F.desc("score"), "path"], top_n)
    hot_keys = find_hot_keys_from_counts(profiles, ["profile"], F.col("users"))
    recommendations = salted_join(
        histories.select("distinct_id", "profile"), top_paths, ["profile"], hot=hot_keys
    )
    return recommendations.select("distinct_id", "place", "path")


def recommend_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three paths each user has not completed yet, based on what similar users adopted."""
    return suggest_paths(read_app_events(spark, data_dir))
