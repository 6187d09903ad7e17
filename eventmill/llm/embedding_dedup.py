"""Group near-duplicate embeddings using a robust-pruned graph over overlapping cluster shards.

Exact duplicates are collapsed into one weighted point. A graph is built per shard, and each point's adjacency lists
are merged across shards. Every point is then queried against its shards. Queries are forwarded to any other shards
their matches point to, until no new ones remain. Pairs are verified and counted in-task, never materialized as rows.
"""

import logging
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmill.errors import JobError
from eventmill.llm import arrays, pruned_graph
from eventmill.llm.documents import MAX_ID, order_to_id, with_component_ids
from eventmill.llm.vector_shards import (
    apply_in_blocks,
    cluster_shards,
    unit_vectors,
    with_shard_counts,
)
from eventmill.operators.components import merge_roots
from eventmill.operators.joins import find_hot_keys_from_counts, salted_join
from eventmill.scratch import materialize
from eventmill.sources.tables import read_table

SHARD_SIZE = 2_000
AUDIT_QUERIES = 2_000
AUDIT_SAMPLE_FRACTION = 1 / 50
AUDIT_SINGLE_LINK_SAMPLES = 1_000
OVERLAPS = (2, 3, 5, 8)
# Searches run in single precision and traverse points just below the threshold, which may lead to more matches.
_SEARCH_MARGIN = 0.02
_AUDIT_BLOCK = 8_000
_AUDIT_QUERIES_PER_BLOCK = 500
_FEW_NEIGHBOURS = 4
_VECTOR_KEY = ["order", "check"]
_EDGES_SCHEMA = (
    "node long, edges array<long>, leads array<struct<shard: long, seed: long>>"
)
_SEARCH_RESULT_SCHEMA = (
    "node long, root long, n_links long, onward array<struct<shard: long, seed: long>>"
)

log = logging.getLogger(__name__)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of same-label links at cosine >= 0.93 and the minimum ``vec_id`` in its component."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    min_recall: float = 0.95,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and the search's ``audited_recall`` for each row.

    Two rows are linked if they share a non-null ``label`` and the double-precision cosine similarity of their
    ``embedding`` is at least ``min_cosine``. Vectors that are null, empty, all zero, or contain a null or non-finite
    value are never linked, nor are vectors of different dimensions. Duplicate rows are linked to each other.

    Recall is audited by comparing a sample, which scales with the table, against all rows by brute force. The search
    must reach ``min_recall`` separately for each label size tier and for vectors with one or few neighbours. Otherwise
    it is retried with more shard overlap, and ``JobError`` is raised if the largest overlap also fails.
    """
    if not 0 < min_cosine < 1 or shard_size < 2 * OVERLAPS[-1]:
        raise ValueError(
            f"min_cosine must lie between 0 and 1, and shard_size be at least {2 * OVERLAPS[-1]}"
        )
    rows = _with_vector_key(embeddings)
    points = materialize(
        rows.where(F.col("vector").isNotNull())
        .groupBy("space", *_VECTOR_KEY)
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("own_id").alias("first_id"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    ground_truth = _sample_ground_truth(points, min_cosine, shard_size)
    for overlap in OVERLAPS:
        sharded_points = cluster_shards(
            points.select("node", "space", "order", "vector", "copies"),
            shard_size,
            overlap,
        )
        search_results = _search_graph(
            _build_merged_graph(sharded_points, min_cosine), min_cosine
        )
        link_counts = search_results.groupBy("node").agg(
            F.sum("n_links").alias("n_links")
        )
        recall, worst_recall = _estimate_recall(ground_truth, link_counts)
        if worst_recall >= min_recall:
            break
        log.warning(
            "Recall is %.3f with each vector in %d shards", worst_recall, overlap
        )
    else:
        raise JobError(
            f"The search reached a recall of {worst_recall:.3f}, not {min_recall}. Raise shard_size."
        )

    edges = search_results.where(F.col("node") != F.col("root")).selectExpr(
        "root AS a", "node AS b"
    )
    nodes = with_component_ids(points.drop("space", "vector"), edges).join(
        link_counts, "node", "left"
    )
    hot_keys = find_hot_keys_from_counts(points, _VECTOR_KEY, F.col("copies"))
    joined = salted_join(
        rows.drop("space", "vector"), nodes, _VECTOR_KEY, "left", hot_keys
    )
    return joined.withColumn(
        "component_id", F.coalesce("component_id", "own_id")
    ).select(
        order_to_id("own_id").alias("vec_id"),
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        order_to_id("component_id").alias("component_id"),
        (F.col("own_id") == F.col("component_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _with_vector_key(embeddings: DataFrame) -> DataFrame:
    """Return each row's ``vector`` (null if invalid), ``space`` (hash of label and dimension) and a 128-bit key of both."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    is_valid = F.forall(vector, lambda value: F.abs(value) < float("inf")) & F.exists(
        vector, lambda value: value != 0
    )
    rows = embeddings.select(
        F.coalesce(F.col("vec_id").cast("long"), F.lit(MAX_ID)).alias("own_id"),
        F.xxhash64("label", F.size(vector)).alias("space"),
        F.when(is_valid & F.col("label").isNotNull(), vector).alias("vector"),
    )
    return rows.withColumns(
        {name: F.xxhash64(F.lit(name), "space", "vector") for name in _VECTOR_KEY}
    )


def _build_merged_graph(sharded_points: DataFrame, min_cosine: float) -> DataFrame:
    """Build per-shard graphs and return the shard members with their ``edges`` and ``leads`` merged across shards."""
    shard_edges = sharded_points.groupBy("shard").applyInArrow(
        lambda shard: _build_shard_edges(shard, min_cosine), _EDGES_SCHEMA
    )
    merge_exprs = [
        F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
        for name in ("edges", "leads")
    ]
    members = sharded_points.where(F.col("sample") == 0).drop(
        "space", "sample", "closeness"
    )
    return materialize(
        members.join(shard_edges.groupBy("node").agg(*merge_exprs), "node")
    )


def _build_shard_edges(shard: pa.Table, min_cosine: float) -> pa.Table:
    """Build one shard's pruned graph. ``leads`` routes each endpoint of an in-range edge to the other's home shard."""
    shard = shard.sort_by("order")
    vectors = unit_vectors(shard).astype(np.float32)
    nodes = shard["node"].to_numpy()
    homes = shard["home"].to_numpy()
    adjacency = pruned_graph.build_graph(vectors)
    has_edge = adjacency != pruned_graph.NO_NODE
    cosines = np.column_stack(
        [
            np.einsum("nd,nd->n", vectors, vectors.take(indices, axis=0))
            for indices in adjacency.T
        ]
    )
    cross_edges = np.nonzero(
        has_edge
        & (cosines >= min_cosine - _SEARCH_MARGIN)
        & (homes[adjacency] != homes[:, None])
    )
    sources = np.append(cross_edges[0], adjacency[cross_edges])
    targets = np.append(adjacency[cross_edges], cross_edges[0])
    _, unique_idx = np.unique(
        np.column_stack([sources, homes[targets]]), axis=0, return_index=True
    )
    routes = pa.StructArray.from_arrays(
        [homes[targets[unique_idx]], nodes[targets[unique_idx]]], ["shard", "seed"]
    )
    return pa.table(
        {
            "node": nodes,
            "edges": arrays.to_list_array(
                nodes[adjacency[has_edge]], has_edge.sum(axis=1)
            ),
            "leads": arrays.to_list_array(
                routes, np.bincount(sources[unique_idx], minlength=len(nodes))
            ),
        }
    )


def _search_graph(graph: DataFrame, min_cosine: float) -> DataFrame:
    """Query every point against its own shards, then iteratively against the unvisited shards its matches route to."""
    points = graph.where(F.col("shard") == F.col("home")).drop(
        "shard", "edges", "leads"
    )
    queries = graph.drop("edges", "leads").withColumn("seed", F.col("node"))
    visited = []
    results = []
    schema = StructType.fromDDL(_SEARCH_RESULT_SCHEMA)
    while True:
        counts = materialize(queries.groupBy("shard").count())
        round_result = apply_in_blocks(
            with_shard_counts(queries, counts),
            graph,
            counts,
            lambda block, members: _search_shard(block, members, min_cosine),
            schema,
        )
        results.append(materialize(round_result))
        visited.append(queries.select("node", "shard"))
        forwarded = (
            results[-1]
            .select("node", F.inline("onward"))
            .groupBy("node", "shard")
            .agg(F.min("seed").alias("seed"))
        )
        frontier = forwarded.join(
            reduce(DataFrame.union, visited), ["node", "shard"], "left_anti"
        )
        if (queries := materialize(frontier.join(points, "node"))).isEmpty():
            return reduce(DataFrame.union, results)


def _search_shard(queries: pa.Table, members: pa.Table, min_cosine: float) -> pa.Table:
    """Run a block of queries against one shard. Return link counts, a spanning forest and the shards to search next.

    A pair may be found in several shards and in both directions, so count it only in the lower-``order`` point's home shard.
    """
    members = members.sort_by("order").combine_chunks().to_batches()[0]
    n_members = len(members)
    nodes = pd.Index(members["node"].to_numpy())
    combined = {
        name: np.concatenate([members[name].to_numpy(), queries[name].to_numpy()])
        for name in ("node", "order", "copies", "home")
    }
    is_home_shard = combined["home"] == members["shard"][0].as_py()
    adjacency, member_routes = _build_local_adjacency(members, nodes)
    roots, n_links = np.arange(n_members + len(queries)), np.zeros(
        n_members + len(queries), np.int64
    )
    next_shards = [[] for _ in roots]
    seeds = nodes.get_indexer(queries["seed"].to_numpy())
    for batch in _batch_range_search(
        unit_vectors(members), adjacency, unit_vectors(queries), seeds, min_cosine
    ):
        pairs = []
        for query_idx, matches in batch:
            query_row = n_members + query_idx
            counted = matches[
                is_home_shard[matches]
                & (combined["order"][matches] < combined["order"][query_row])
            ]
            n_links[query_row] += combined["copies"][counted].sum()
            n_links[counted] += combined["copies"][query_row]
            pairs.append(np.column_stack([counted, np.full_like(counted, query_row)]))
            routes = {}
            for match in matches.tolist():
                routes.update(member_routes[match])
            routes.pop(combined["home"][query_row], None)
            next_shards[query_row] = list(routes.items())
        roots = merge_roots(roots, np.concatenate(pairs))
    routes = pa.array(
        next_shards, pa.list_(pa.struct({"shard": pa.int64(), "seed": pa.int64()}))
    )
    table = pa.table(
        {
            "node": combined["node"],
            "root": combined["node"][roots],
            "n_links": n_links,
            "onward": routes,
        }
    )
    return table.filter((n_links > 0) | (arrays.list_lengths(routes) > 0))


def _build_local_adjacency(
    members: pa.RecordBatch, nodes: pd.Index
) -> tuple[np.ndarray, list[dict[int, int]]]:
    """Return the adjacency table of merged edges within a shard, and each member's map of other shards to seed nodes."""
    shard = members["shard"][0].as_py()
    targets = nodes.get_indexer(members["edges"].flatten().to_numpy())
    sources = arrays.segment_ids(arrays.list_lengths(members["edges"]))[targets >= 0]
    max_degree = np.bincount(sources, minlength=1).max()
    member_routes = [
        {route["shard"]: route["seed"] for route in routes} | {home: node}
        for routes, home, node in zip(
            members["leads"].tolist(), members["home"].tolist(), nodes, strict=True
        )
    ]
    for seed_by_shard in member_routes:
        seed_by_shard.pop(shard, None)
    return (
        pruned_graph.to_adjacency_table(
            sources, targets[targets >= 0], len(nodes), max_degree
        ),
        member_routes,
    )


def _batch_range_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    min_cosine: float,
) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Yield batches of query indices with their verified matches. Each search starts from the medoids and its seed."""
    vectors_f32 = vectors.astype(np.float32)
    queries_f32 = queries.astype(np.float32)
    threshold = min_cosine - _SEARCH_MARGIN
    medoids = pruned_graph.find_medoids(vectors_f32)
    undirected = pruned_graph.to_undirected_matrix(adjacency)
    for rows in pruned_graph.iter_batch_indices(queries):
        entry_points = np.column_stack([np.tile(medoids, (len(rows), 1)), seeds[rows]])
        beams, cosines = pruned_graph.greedy_search(
            vectors_f32, adjacency, queries_f32[rows], entry_points
        )
        batch = []
        for row, beam, in_range in zip(
            rows.tolist(), beams, cosines >= threshold, strict=True
        ):
            candidates = pruned_graph.expand_range(
                vectors_f32, undirected, queries_f32[row], beam[in_range], threshold
            )
            batch.append(
                (row, candidates[vectors[candidates] @ queries[row] >= min_cosine])
            )
        yield batch


def _sample_ground_truth(
    points: DataFrame, min_cosine: float, shard_size: int
) -> DataFrame:
    """Return the sampled points that have links, with their exact link counts and sampling ``weight``.

    Recall drops as a space grows, so sampling is stratified by space size. Each ``tier`` samples ``AUDIT_SAMPLE_FRACTION``
    of its points, and at least about ``AUDIT_QUERIES``. Isolated pairs are the easiest to miss, so the sample grows
    until ``AUDIT_SINGLE_LINK_SAMPLES`` of its points have exactly one neighbour, or until it includes every point.
    """
    tier_expr = F.ceil(F.log(4.0, F.ceil(F.col("count") / shard_size)))
    space_sizes = materialize(
        points.groupBy("space").count().withColumn("tier", tier_expr)
    )
    hot_keys = find_hot_keys_from_counts(space_sizes, ["space"], F.col("count"))
    tiered = salted_join(
        points.select("node", "space", "order", "vector", "copies"),
        space_sizes,
        ["space"],
        hot=hot_keys,
    )
    samples = []
    for tier, total in space_sizes.groupBy("tier").agg(F.sum("count")).collect() or [
        (0, 1)
    ]:
        parts, n_single_link, fraction, next_fraction = (
            [],
            0,
            0.0,
            min(1.0, max(AUDIT_SAMPLE_FRACTION, AUDIT_QUERIES / total)),
        )
        while fraction < 1 and n_single_link < AUDIT_SINGLE_LINK_SAMPLES:
            parts.append(
                materialize(
                    _count_exact_links(
                        tiered.where(F.col("tier") == tier),
                        fraction,
                        next_fraction,
                        min_cosine,
                    )
                )
            )
            n_single_link += parts[-1].where(F.col("neighbours") == 1).count()
            fraction, next_fraction = next_fraction, min(1.0, 8 * next_fraction)
        samples += [
            part.withColumns({"tier": F.lit(tier), "weight": F.lit(1 / fraction)})
            for part in parts
        ]
    return reduce(DataFrame.union, samples)


def _count_exact_links(
    points: DataFrame, low: float, high: float, min_cosine: float
) -> DataFrame:
    """Count ``neighbours`` and ``exact`` links by brute force for points whose normalized hash is in ``[low, high)``.

    Each query block is paired with each row block in its space, so no task holds more than two blocks at a time.
    """

    def assign_blocks(count: Column) -> tuple[Column, Column]:
        n_blocks = F.ceil(count / _AUDIT_BLOCK)
        return F.pmod("order", n_blocks), F.explode(F.sequence(F.lit(0), n_blocks - 1))

    (query_block, all_query_blocks), (row_block, all_row_blocks) = assign_blocks(
        F.col("count") * (high - low)
    ), assign_blocks(F.col("count"))
    sample_key = F.pmod(F.xxhash64("order"), F.lit(1 << 52)) / (1 << 52)
    columns = ["node", "space", "vector", "copies"]
    queries = points.where((sample_key >= low) & (sample_key < high)).select(
        *columns, query_block.alias("x"), all_row_blocks.alias("y")
    )
    rows = points.select(*columns, all_query_blocks.alias("x"), row_block.alias("y"))
    tiles = queries.withColumn("asks", F.lit(True)).union(
        rows.withColumn("asks", F.lit(False))
    )
    partial_counts = tiles.groupBy("space", "x", "y").applyInArrow(
        lambda tile: _count_tile_matches(tile, min_cosine),
        "node long, neighbours long, exact long",
    )
    return partial_counts.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("neighbours", "exact"))
    )


def _count_tile_matches(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Count each query's neighbours in a tile and the input rows they represent, omitting queries with no matches."""
    is_query = tile["asks"].to_numpy()
    queries = tile.filter(is_query)
    rows = tile.filter(~is_query)
    query_nodes, (neighbours, exact_links) = queries["node"].to_numpy(), np.zeros(
        (2, len(queries)), np.int64
    )
    if len(queries) and len(rows):
        query_vectors = unit_vectors(queries)
        row_vectors = unit_vectors(rows)
        row_nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        for start in range(0, len(queries), _AUDIT_QUERIES_PER_BLOCK):
            block = slice(start, start + _AUDIT_QUERIES_PER_BLOCK)
            is_match = (query_nodes[block, None] != row_nodes) & (
                query_vectors[block] @ row_vectors.T >= min_cosine
            )
            neighbours[block], exact_links[block] = is_match.sum(axis=1), np.einsum(
                "qr,r->q", is_match, copies
            )
    return pa.table(
        {"node": query_nodes, "neighbours": neighbours, "exact": exact_links}
    ).filter(neighbours > 0)


def _estimate_recall(
    ground_truth: DataFrame, link_counts: DataFrame
) -> tuple[float, float]:
    """Return the overall recall and the worst recall across tiers and neighbour-count buckets (one, few or any).

    Each is the lower of micro-averaged (per link) and macro-averaged (per point) recall. There are no false positives,
    so comparing counts is enough. ``ground_truth`` is empty only if comparing all pairs found no links; recall is then 1.
    """
    joined = ground_truth.join(link_counts, "node", "left").fillna(0)
    weight = F.col("weight")
    micro_recall = F.sum(weight * F.col("n_links")) / F.sum(weight * F.col("exact"))
    macro_recall = F.sum(weight * F.col("n_links") / F.col("exact")) / F.sum(weight)
    recalls = (
        joined.withColumn(
            "at_most", F.explode(F.lit([1.0, float(_FEW_NEIGHBOURS), float("inf")]))
        )
        .where(F.col("neighbours") <= F.col("at_most"))
        .groupingSets([["at_most", "tier"], ["at_most"]], "at_most", "tier")
        .agg(F.round(F.least(micro_recall, macro_recall), 9))
    )
    recall_by_group = {
        (max_neighbours, tier): recall
        for max_neighbours, tier, recall in recalls.collect()
    }
    return recall_by_group.get((float("inf"), None), 1.0), min(
        recall_by_group.values(), default=1.0
    )
