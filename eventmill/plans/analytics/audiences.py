"""Approximate distinct user counts from sketches: small, mergeable summaries that can outlive the raw events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import COMPLETION, has, is_event_type
from eventmill.functions.clock import monday_of
from eventmill.functions.encoders import path_name
from eventmill.operators.windows import with_row_number
from eventmill.scratch import materialize, create_scratch_folder
from eventmill.sources.tables import read_app_events, replace_table

# Sketches of 2**14 entries have a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch (about 16 KB) of identified users per day and country."""
    # Hash the ids first because sketches ignore empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64("distinct_id"), _HLL_LG_CONFIG_K)
    return (
        events.filter(has("distinct_id"))
        .groupBy("export_day", "country_code")
        .agg(F.count("*").alias("event_count"), user_sketch.alias("users"))
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per week and country, per week, per country and overall from ``daily_user_sketches``."""
    levels = F.lit(["week_country", "week", "country", "all"])
    return (
        sketches.withColumn("week", monday_of("export_day"))
        .cube("week", "country_code")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
        .select("level", "week", "country_code", "event_count", "approx_users")
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per week and country, with totals, from stored daily sketches."""
    sketches = daily_user_sketches(read_app_events(spark, data_dir))
    return roll_up_sketches(
        replace_table(
            sketches, f"{create_scratch_folder(spark, 'sketches')}/daily_users"
        )
    )


def estimate_audience_overlaps(events: DataFrame) -> DataFrame:
    """For each pair of paths, estimate how many users completed either and how many completed both.

    Each path is aggregated into one theta sketch, so only sketches are joined. Pairs are generated by numbering
    the paths and joining each to all lower-numbered ones.
    """
    path_sketches = materialize(
        events.filter(is_event_type(COMPLETION) & has("distinct_id"))
        .select(
            F.xxhash64("distinct_id").alias("user_hash"),
            F.explode("paths_completed").alias("label"),
        )
        .filter(has("label"))
        .groupBy(path_name(F.col("label")).alias("path"))
        .agg(F.theta_sketch_agg("user_hash", _HLL_LG_CONFIG_K).alias("users"))
    )
    numbered = with_row_number(path_sketches, keys=[], order=["path"]).select(
        "position", "path", "users"
    )
    pairs = numbered.filter("position > 1").selectExpr(
        "explode(sequence(1L, position - 1)) AS a", "position AS b"
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("users_a", "users_b", _HLL_LG_CONFIG_K)
    )
    overlap = F.theta_sketch_estimate(F.theta_intersection("users_a", "users_b"))
    return (
        pairs.join(numbered.toDF("a", "path_a", "users_a"), "a")
        .join(numbered.toDF("b", "path_b", "users_b"), "b")
        .select(
            "path_a",
            "path_b",
            union_size.alias("approx_either"),
            F.least(overlap, union_size).alias("approx_both"),
        )
    )


def approx_path_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of paths, estimate the overlap between the users who completed them."""
    return estimate_audience_overlaps(read_app_events(spark, data_dir))
