"""Iterative value propagation along weighted edges, used for PageRank and absorption probabilities."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.operators.joins import find_hot_keys_from_counts, salted_join
from eventmill.scratch import materialize
from eventmill.session import derive_session

EDGES_PER_SALT = 100_000
STEPS_PER_CHECKPOINT = 10
LINKS_PER_TASK = 250_000
MIN_PARTITIONS = 4


def propagate(
    edges: DataFrame,
    seeds: DataFrame,
    max_steps: int | None = None,
    tolerance: float = 1e-9,
    edges_per_salt: int = EDGES_PER_SALT,
) -> DataFrame:
    """Return each ``node`` with its ``value``: its own seed plus all contributions propagated from the seeds.

    ``edges`` has ``source``, ``target`` and a ``weight`` that multiplies values sent along the edge. ``seeds`` has
    one row per ``node`` with its ``seed``. Weights and seeds must be non-negative. Values propagate for at most
    ``max_steps`` hops. Without that limit, each node's outgoing weights must sum to less than 1, and iteration stops
    once the values grow by no more than ``tolerance`` times their sum between two checkpoints.

    Each step is one join and one aggregation. The edges are partitioned once, with high-degree nodes salted, so
    only values are shuffled. The values are checkpointed to the shared folder every few steps.
    """
    # Disable AQE: the partitioning is fixed, so it would only re-plan all remaining steps after every shuffle.
    loop_session = derive_session(
        edges.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    )
    out_degrees = edges.groupBy(F.col("source").alias("node")).count()
    num_salts = F.coalesce(F.ceil(F.col("count") / edges_per_salt), F.lit(1))
    nodes = materialize(
        seeds.join(out_degrees, "node", "left").withColumn("salts", num_salts)
    )
    salted_edges = materialize(_salt_edges(edges, nodes), read_in=loop_session)
    loop_session.conf.set(
        "spark.sql.shuffle.partitions", _choose_partition_count(salted_edges)
    )
    salted_edges = (
        salted_edges.repartition("node", "salt")
        .sortWithinPartitions("node", "salt")
        .persist()
    )
    values = materialize(
        nodes.selectExpr("node", "seed AS value", "salts"), read_in=loop_session
    )
    remaining_steps, total = max_steps, 0.0
    try:
        while remaining_steps != 0:
            num_steps = min(
                STEPS_PER_CHECKPOINT, remaining_steps or STEPS_PER_CHECKPOINT
            )
            for _ in range(num_steps):
                values = _step(salted_edges, values)
            values = materialize(values)
            if remaining_steps:
                remaining_steps -= num_steps
            else:
                previous_total, total = (
                    total,
                    values.agg(F.sum("value")).first()[0] or 0.0,
                )
                if total - previous_total <= tolerance * total:
                    break
    finally:
        salted_edges.unpersist()
    return materialize(values.select("node", "value"), read_in=edges.sparkSession)


def _salt_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Key edges by source ``node`` and salt, adding a zero-weight self-loop with each node's seed and salt count."""
    hot = find_hot_keys_from_counts(nodes, ["node"], F.col("count"))
    joined = salted_join(
        edges.withColumnRenamed("source", "node"),
        nodes.select("node", "salts"),
        ["node"],
        hot=hot,
    )
    salted = joined.selectExpr(
        "node",
        "pmod(xxhash64(target), salts) AS salt",
        "target",
        "weight",
        "0D AS seed",
    )
    self_loops = nodes.selectExpr(
        "node",
        "0L AS salt",
        "node AS target",
        "0D AS weight",
        "seed",
        "salts AS target_salts",
    )
    return self_loops.unionByName(salted, allowMissingColumns=True)


def _choose_partition_count(edges: DataFrame) -> int:
    """Return a partition count sized for the graph, capped at the session's shuffle partition count.

    The session setting is tuned for the much larger raw data. Extra tasks are costly: even a nearly empty task
    reports metrics to the driver for all steps since the last checkpoint, and a run has hundreds of stages.
    """
    num_partitions = max(MIN_PARTITIONS, math.ceil(edges.count() / LINKS_PER_TASK))
    return min(
        num_partitions, int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _step(salted_edges: DataFrame, values: DataFrame) -> DataFrame:
    replicated_values = values.selectExpr(
        "node", "explode(sequence(0L, salts - 1)) AS salt", "value"
    )
    return (
        salted_edges.join(replicated_values.hint("merge"), ["node", "salt"])
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.sum(F.expr("seed + weight * value")).alias("value"),
            F.max("target_salts").alias("salts"),
        )
    )
