"""Segment users by the paths they tend to complete."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import COMPLETION, has, is_event_type
from eventmill.functions.encoders import (
    NO_PATH,
    STANDARD_PATHS,
    path_indicators,
    path_set,
)
from eventmill.scratch import materialize
from eventmill.sources.tables import read_app_events

PROFILE_PATHS = tuple(path for path in STANDARD_PATHS if path != NO_PATH)

_USERS_PER_TASK = 200_000


def path_profiles(events: DataFrame) -> DataFrame:
    """For each user with completions, compute the completion count and the fraction containing each standard path."""
    return (
        events.filter(is_event_type(COMPLETION) & has("distinct_id"))
        .withColumn("paths", path_set("paths_completed"))
        .select("distinct_id", *path_indicators("paths", PROFILE_PATHS))
        .groupBy("distinct_id")
        .agg(
            F.count("*").alias("completions"),
            *(F.avg(path).alias(path) for path in PROFILE_PATHS),
        )
    )


def cluster_users(events: DataFrame, num_segments: int = 4, seed: int = 0) -> DataFrame:
    """Assign each user a k-means ``segment`` and compute their Euclidean ``distance`` from its centroid."""
    assignments = _assign_segments(
        materialize(path_profiles(events)), num_segments, seed
    )
    centroids = assignments.groupBy("segment").agg(
        *(F.avg(path).alias(f"mean_{path}") for path in PROFILE_PATHS)
    )
    distance = F.sqrt(
        sum((F.col(path) - F.col(f"mean_{path}")) ** 2 for path in PROFILE_PATHS)
    )
    return assignments.join(F.broadcast(centroids), "segment").select(
        "distinct_id", "completions", "segment", distance.alias("distance")
    )


def _assign_segments(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    num_partitions = math.ceil(profiles.count() / _USERS_PER_TASK)
    if not num_partitions:
        return profiles.withColumn("segment", F.lit(0))
    feature_vector = array_to_vector(F.array(*PROFILE_PATHS))
    # Most users have few completions, so many profiles are identical. Train on distinct profiles weighted by count.
    # Partitioning and row order depend only on the data, making the seeded fit reproducible on any Spark cluster.
    distinct_profiles = (
        profiles.groupBy(*PROFILE_PATHS)
        .count()
        .repartition(num_partitions, *PROFILE_PATHS)
        .sortWithinPartitions(*PROFILE_PATHS)
        .select(feature_vector.alias("features"), "count")
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        tol=1e-3,
    )
    return kmeans.fit(distinct_profiles).transform(
        profiles.withColumn("features", feature_vector)
    )


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by the paths they tend to complete."""
    return cluster_users(read_app_events(spark, data_dir))
