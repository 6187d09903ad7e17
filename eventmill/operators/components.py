"""Connected components via iterative graph contraction, for graphs with long chains and high-degree nodes."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmill.operators.joins import salted_join
from eventmill.scratch import materialize

LINKS_PER_TASK = 500_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the non-null columns ``a`` and ``b`` to its ``component``, identified by a member node.

    Each iteration hash-partitions the distinct edges, spreading a high-degree node's edges across all tasks.
    Each task runs union-find on its own edges. When tasks assign different roots to the same node, edges between
    those roots form the contracted graph for the next iteration. Roots are chosen in a new random order each time,
    which shrinks even a simple chain by a third, so the iteration count is logarithmic in the graph size.
    The first iteration uses all shuffle partitions, and the loop ends once the edges fit in a single task.
    """
    node_type = links.schema["a"].dataType.simpleString()
    leader_mappings = []
    shuffle_partitions = int(
        links.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    while True:
        links = materialize(links.select("a", "b").distinct())
        num_tasks = max(
            1 if leader_mappings else shuffle_partitions,
            math.ceil(links.count() / links_per_task),
        )
        ranked = links.withColumns(
            {
                f"rank_{col}": F.xxhash64(F.lit(len(leader_mappings)), col)
                for col in ("a", "b")
            }
        )
        grouped = ranked.withColumn(
            "task", F.pmod(F.xxhash64("a", "b"), F.lit(num_tasks))
        ).groupBy("task")
        roots = grouped.applyInPandas(
            _find_local_roots, f"node {node_type}, root {node_type}, rank long"
        )
        if num_tasks == 1:
            break
        # Each node has at most one row per task, which bounds the window partition size.
        leader = F.first("root").over(
            Window.partitionBy("node").orderBy("rank", "root")
        )
        roots_with_leader = materialize(roots.withColumn("leader", leader))
        leader_mappings.append(roots_with_leader.select("node", "leader").distinct())
        links = roots_with_leader.where(F.col("root") != F.col("leader")).selectExpr(
            "leader AS a", "root AS b"
        )

    components = materialize(roots.select("node", F.col("root").alias("component")))
    for leader_mapping in reversed(leader_mappings):
        joined = salted_join(
            leader_mapping,
            components.withColumnRenamed("node", "leader"),
            ["leader"],
            "left",
        )
        components = materialize(
            joined.select("node", F.coalesce("component", "leader").alias("component"))
        )
    return components


def merge_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Apply ``edges`` to ``roots`` with vectorized union-find and return the smallest node in each node's component."""
    roots, edges = roots.copy(), roots[edges]
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _find_local_roots(links: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the lowest-ranked node in its component, using only one task's edges."""
    codes, nodes = pd.factorize(links[["a", "b"]].to_numpy().ravel())
    ranks = np.empty(len(nodes), np.int64)
    ranks[codes] = links[["rank_a", "rank_b"]].to_numpy().ravel()
    order = np.argsort(ranks)
    roots = merge_roots(np.arange(len(nodes)), np.argsort(order)[codes].reshape(-1, 2))
    return pd.DataFrame(
        {"node": nodes[order], "root": nodes[order][roots], "rank": ranks[order][roots]}
    )
