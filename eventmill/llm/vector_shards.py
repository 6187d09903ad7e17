"""Partition vectors into overlapping shards of bounded size using hierarchical k-means."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventmill.llm import arrays
from eventmill.operators.joins import find_hot_keys_from_counts, salted_join
from eventmill.scratch import materialize

KMEANS_SAMPLE_SIZE = 5_000
_KMEANS_ITERATIONS = 8
_MAX_CHILDREN = 128
_ROWS_PER_BLOCK = 4_000


def unit_vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the ``vector`` column as an L2-normalized float64 matrix. Vectors must be non-zero and equal in length."""
    list_array = pa.chunked_array(batch["vector"]).combine_chunks()
    vectors = (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cluster_shards(points: DataFrame, shard_size: int, overlap: int) -> DataFrame:
    """Return one row per point and assigned ``shard``, with ``home`` set to its nearest shard in ``sample`` 0.

    ``points`` has a unique ``node``, a ``vector``, the vector's hash in ``order``, and a ``space`` that groups
    comparable vectors and serves as the initial shard. Shards larger than ``shard_size`` are split by k-means, fitted
    on about ``KMEANS_SAMPLE_SIZE`` points. Each point is kept in the ``overlap`` shards with the nearest centroids.

    Sample 0 contains all points. Each subsequent sample is an eighth of the previous one and is sharded separately,
    which connects neighbouring clusters that are too large to share a shard.
    """
    trailing_zeros = F.bit_count(F.expr("~order & ((order | (1L << 60)) - 1)"))
    sampled = points.withColumn(
        "sample", F.explode(F.sequence(F.lit(0), F.floor(trailing_zeros / 3)))
    )
    initial_shard = F.when(F.col("sample") == 0, F.col("space")).otherwise(
        F.xxhash64("space", "sample")
    )
    assigned = sampled.withColumns(
        {"shard": initial_shard, "closeness": F.lit(1.0), "home": F.col("space")}
    )
    schema = assigned.drop("home").schema.toNullable()
    while not (
        oversized := materialize(
            assigned.groupBy("shard").count().where(F.col("count") > shard_size)
        )
    ).isEmpty():
        counted = with_shard_counts(assigned.drop("home"), oversized)
        to_split = counted.where(F.col("count").isNotNull())
        training_sample = to_split.where(
            F.pmod(F.xxhash64("order", "shard"), F.col("count")) < KMEANS_SAMPLE_SIZE
        )
        centroids = training_sample.groupBy("shard").applyInArrow(
            lambda sample: _fit_centres(sample, shard_size, overlap),
            "shard long, child long, vector array<double>",
        )
        reassigned = apply_in_blocks(
            to_split,
            centroids,
            oversized,
            lambda block, lookup: _assign_to_centres(block, lookup, overlap),
            schema,
        )
        by_node = Window.partitionBy("node")
        nearest_first = [F.desc("closeness"), "shard"]
        assigned = materialize(
            reassigned.unionByName(counted.where(F.col("count").isNull()).drop("count"))
            .withColumn(
                "home", F.first("shard").over(by_node.orderBy("sample", *nearest_first))
            )
            .withColumn(
                "rank",
                F.row_number().over(
                    Window.partitionBy("node", "sample").orderBy(*nearest_first)
                ),
            )
            .where(F.col("rank") <= overlap)
            .drop("rank")
        )
    return assigned


def with_shard_counts(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the ``count`` of each row's ``shard``, or null if the shard is not in ``counts``."""
    return salted_join(
        df,
        counts,
        ["shard"],
        "left",
        find_hot_keys_from_counts(counts, ["shard"], F.col("count")),
    )


def apply_in_blocks(
    df: DataFrame,
    lookup: DataFrame,
    counts: DataFrame,
    func: Callable,
    schema: StructType,
) -> DataFrame:
    """Split ``with_shard_counts`` output into bounded blocks and call ``func(block, shard_lookup)`` on each."""
    num_blocks = F.ceil(F.col("count") / _ROWS_PER_BLOCK)
    bucketed = df.withColumn("block", F.pmod("order", num_blocks)).drop("count")
    replicated = lookup.join(counts, "shard").withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    # Both sides may derive from the same DataFrame, so re-alias the columns to avoid ambiguity in the cogroup.
    bucketed, replicated = (side.toDF(*side.columns) for side in (bucketed, replicated))
    empty = to_arrow_schema(schema).empty_table()

    def apply_to_block(block: pa.Table, shard_lookup: pa.Table) -> pa.Table:
        return (
            func(block.drop_columns("block"), shard_lookup).cast(empty.schema)
            if len(block)
            else empty
        )

    return (
        bucketed.groupBy("shard", "block")
        .cogroup(replicated.groupBy("shard", "block"))
        .applyInArrow(apply_to_block, schema)
    )


def _fit_centres(sample: pa.Table, shard_size: int, overlap: int) -> pa.Table:
    """Fit spherical k-means with enough centroids to leave the child shards about two thirds full."""
    shard = sample["shard"].to_numpy()[:1]
    count = sample["count"][0].as_py()
    permutation = np.argsort(
        arrays.mix64((sample["order"].to_numpy() ^ shard).view(np.uint64))
    )
    vectors = unit_vectors(sample)[permutation]
    centroids = vectors[
        : max(
            2 * overlap,
            min(_MAX_CHILDREN, math.ceil(1.5 * overlap * count / shard_size)),
        )
    ].copy()
    child_ids = arrays.mix64(
        arrays.mix64(shard.view(np.uint64))
        + np.arange(1, len(centroids) + 1, dtype=np.uint64)
    )
    for _ in range(_KMEANS_ITERATIONS):
        sums = (
            np.eye(len(centroids))[(vectors @ centroids.T).argmax(axis=1)].T @ vectors
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    list_array = arrays.to_list_array(
        centroids.ravel(), np.full(len(centroids), centroids.shape[1])
    )
    return pa.table(
        {
            "shard": shard.repeat(len(centroids)),
            "child": child_ids.view(np.int64),
            "vector": list_array,
        }
    )


def _assign_to_centres(points: pa.Table, centroids: pa.Table, overlap: int) -> pa.Table:
    """Assign each point to its nearest centroids. Hash-based jitter breaks ties so parallel vectors spread out."""
    child_ids = centroids["child"].to_numpy()
    jitter = arrays.mix64(
        (points["order"].to_numpy()[:, None] ^ child_ids).view(np.uint64)
    ) * (1e-10 / 2**64)
    similarity = unit_vectors(points) @ unit_vectors(centroids).T + jitter
    nearest = np.argsort(-similarity, axis=1)[:, :overlap]
    assigned = points.drop_columns(["shard", "closeness"]).take(
        np.arange(len(points)).repeat(nearest.shape[1])
    )
    assigned = assigned.append_column("shard", pa.array(child_ids[nearest.ravel()]))
    return assigned.append_column(
        "closeness", pa.array(np.take_along_axis(similarity, nearest, 1).ravel())
    )
