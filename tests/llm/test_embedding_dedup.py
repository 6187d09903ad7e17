"""Tests for embedding deduplication against brute-force pairwise comparison. All vectors are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmill.errors import JobError
from eventmill.llm import embedding_dedup, pruned_graph
from eventmill.llm.embedding_dedup import group_similar_embeddings
from eventmill.llm.vector_shards import cluster_shards
from eventmill.sources.tables import create_small_dataframe
from tests.llm.support import compute_component_ids
from tests.support import collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_cosine(rng, vectors, cosine):
    """Generate one unit vector per input vector, at exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def generate_near_duplicate_vectors():
    """Generate pairs just above and below the similarity threshold, transitive chains, and two adjacent dense clusters."""
    rng = np.random.default_rng(0)
    base = unit(rng.normal(size=(900, 32)))
    above_threshold = generate_vectors_at_cosine(rng, base[:300], 0.9301)
    centroids = np.vstack([base[-1:], generate_vectors_at_cosine(rng, base[-1:], 0.96)])
    clusters = generate_vectors_at_cosine(rng, centroids.repeat(250, axis=0), 0.999)
    chained = generate_vectors_at_cosine(rng, above_threshold[:80], 0.94)
    below_threshold = generate_vectors_at_cosine(rng, base[300:400], 0.9299)
    return np.vstack([base, above_threshold, chained, below_threshold, clusters])


def test_greedy_search_from_medoids_has_high_recall():
    vectors = unit(np.random.default_rng(0).normal(size=(1_500, 48))).astype(np.float32)
    adjacency = pruned_graph.build_graph(vectors)
    entry_points = np.tile(pruned_graph.find_medoids(vectors), (1_500, 1))
    neighbours, _ = pruned_graph.greedy_search(
        vectors, adjacency, vectors, entry_points
    )
    assert (
        adjacency.shape[1] == pruned_graph.DEGREE
        and (neighbours[:, 0] == np.arange(1_500)).mean() > 0.97
    )


def test_robust_prune_drops_candidate_occluded_by_closer_neighbour():
    angles = np.radians([0, 10, 12, -30])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = pruned_graph.robust_prune(
        vectors, np.array([0]), np.array([[2, 0, 3, 1, 1, pruned_graph.NO_NODE]])
    )
    assert neighbours[neighbours != pruned_graph.NO_NODE].tolist() == [1, 3]


@pytest.mark.parametrize(("shard_size", "recall"), [(2_000, 0.99), (200, 0.95)])
def test_edges_meet_recall_target_without_false_positives(spark, shard_size, recall):
    vectors = generate_near_duplicate_vectors()
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    result_pdf = (
        group_similar_embeddings(
            create_small_dataframe(spark, rows, EMBEDDING_SCHEMA), shard_size=shard_size
        )
        .toPandas()
        .sort_values("vec_id")
    )
    adjacency = (vectors @ vectors.T >= 0.93) & ~np.eye(len(vectors), dtype=bool)
    true_degrees = adjacency.sum(axis=1)
    component_ids = np.array(
        compute_component_ids(len(vectors), np.argwhere(np.triu(adjacency)))
    )
    assert (result_pdf.n_links <= true_degrees).all() and (
        component_ids[result_pdf.component_id] == component_ids
    ).all()
    measured_recall = min(
        result_pdf.n_links.sum() / true_degrees.sum(),
        (result_pdf.n_links[true_degrees > 0] / true_degrees[true_degrees > 0]).mean(),
    )
    assert (
        measured_recall >= recall
        and (result_pdf.component_id == component_ids).mean() >= recall
    )
    assert result_pdf.audited_recall.iloc[0] == pytest.approx(measured_recall)


def test_handles_invalid_vectors_mixed_labels_and_duplicates(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [
        [1, 2],
        [1e300, 2e300],
        [1e-310, 2e-310],
        None,
        [],
        [0, 0],
        [1, None],
        [1, nan],
        [1, inf],
        [1, 2, 0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    rows += [
        (0, [1, 2], 1),
        (10, [1, 2], 2),
        (11, [1, 2], None),
        (12, [1, 2], None),
        (None, [1, 2], 2),
    ]
    embeddings_df = create_small_dataframe(spark, rows, EMBEDDING_SCHEMA).withColumns(
        dict.fromkeys(["node", "vector", "n_links"], F.lit("x"))
    )
    assert collect_sorted_rows(
        group_similar_embeddings(embeddings_df),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    ) == [
        *[(0, 3, 0, True)] * 2,
        (1, 3, 0, False),
        (2, 3, 0, False),
        *((vec_id, int(vec_id == 10), vec_id, True) for vec_id in range(3, 13)),
        (None, 1, 10, False),
    ]
    assert group_similar_embeddings(embeddings_df.limit(0)).count() == 0


def test_collinear_vectors_split_into_bounded_shards(spark):
    columns = [
        "id AS node",
        "0L AS space",
        "xxhash64(id) AS order",
        "array(id, 2D * id) AS vector",
    ]
    assignments_pdf = cluster_shards(
        spark.range(1, 601).selectExpr(columns), shard_size=100, overlap=2
    ).toPandas()
    assert assignments_pdf.shard.value_counts().max() <= 100
    assert (
        assignments_pdf[assignments_pdf["sample"] == 0].node.value_counts().tolist()
        == [2] * 600
    )


def test_failed_recall_audit_raises_job_error(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "OVERLAPS", (1,))
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(
            generate_near_duplicate_vectors()[:1_200].tolist()
        )
    ]
    with pytest.raises(JobError, match="recall"):
        group_similar_embeddings(
            create_small_dataframe(spark, rows, EMBEDDING_SCHEMA), shard_size=200
        )


def test_audit_expands_sample_with_no_edges(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "AUDIT_QUERIES", 2)
    monkeypatch.setattr(embedding_dedup, "OVERLAPS", (1, 5))
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(900, 32)))
    vectors = np.vstack([base, generate_vectors_at_cosine(rng, base[:15], 0.9301)])
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    result_df = group_similar_embeddings(
        create_small_dataframe(spark, rows, EMBEDDING_SCHEMA), shard_size=200
    )
    assert collect_sorted_rows(
        result_df.where("NOT kept"), "vec_id", "component_id"
    ) == [(900 + base_id, base_id) for base_id in range(15)]


def test_high_recall_in_dense_clusters_does_not_mask_missed_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "OVERLAPS", (1,))
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(600, 32)))
    clusters = generate_vectors_at_cosine(rng, base[-50:].repeat(12, axis=0), 0.99999)
    vectors = np.vstack(
        [base, generate_vectors_at_cosine(rng, base[:15], 0.9301), clusters]
    )
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    with pytest.raises(JobError, match="recall"):
        group_similar_embeddings(
            create_small_dataframe(spark, rows, EMBEDDING_SCHEMA), shard_size=200
        )


def test_audit_counts_each_edge_once_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "AUDIT_QUERIES", 200)
    monkeypatch.setattr(embedding_dedup, "_AUDIT_BLOCK", 300)
    vectors = generate_near_duplicate_vectors()
    vectors_df = create_small_dataframe(
        spark, list(enumerate(vectors.tolist())), "node long, vector array<double>"
    )
    points_df = vectors_df.selectExpr(
        "*", "0L AS space", "xxhash64(node) AS order", "2L AS copies"
    )
    true_degrees = ((vectors @ vectors.T >= 0.93).sum(axis=1) - 1).tolist()
    actual = collect_sorted_rows(
        embedding_dedup._sample_ground_truth(points_df, 0.93, 200),
        "node",
        "neighbours",
        "exact",
    )
    assert actual == [
        (node, degree, 2 * degree) for node, degree in enumerate(true_degrees) if degree
    ]
