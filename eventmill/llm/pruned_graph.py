"""A single-layer proximity graph over the unit vectors of one shard (based on Subramanya et al., 2019).

The adjacency table has one row per vector, padded with ``NO_NODE``. Searches are vectorized across queries.
"""

from collections.abc import Iterator

import numpy as np

from eventmill.llm.arrays import segment_positions

NO_NODE = -1
DEGREE = 20
BEAM_WIDTH = 28
_PRUNING_ALPHA = 1.2
_BUILD_PASSES = 2
_NUM_MEDOIDS = 4
_VALUES_PER_BATCH = 20_000
# Packed key with infinite distance, node ``NO_NODE``, and the expanded flag (lowest bit) set.
_SENTINEL_KEY = 0x7F800000_FFFFFFFF
# Vectors are in hash order, so these offsets act as random edges. They link dense clusters disconnected by pruning.
_SHORTCUT_OFFSETS = (1, 7, 41, 211)


def iter_batch_indices(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Yield row indices in batches small enough to be searched together."""
    batch_size = min(512, max(16, _VALUES_PER_BATCH // vectors.shape[1]))
    return (
        np.arange(start, min(start + batch_size, len(vectors)))
        for start in range(0, len(vectors), batch_size)
    )


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the search entry points: the index of the medoid of each of a few clusters."""
    cluster_ids = (vectors @ vectors[:_NUM_MEDOIDS].T).argmax(axis=1)
    clusters = (
        np.flatnonzero(cluster_ids == cluster_id)
        for cluster_id in np.unique(cluster_ids)
    )
    return np.array(
        [
            nodes[(vectors[nodes] @ vectors[nodes].sum(axis=0)).argmax()]
            for nodes in clusters
        ]
    )


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Build the graph's adjacency table, starting from random edges.

    Each pass searches for every vector, prunes the candidate neighbors, and adds reverse edges.
    """
    n_nodes = len(vectors)
    medoids = find_medoids(vectors)
    adjacency = np.random.default_rng(0).integers(0, n_nodes, (n_nodes, DEGREE))
    adjacency[:, 0] = np.roll(np.arange(n_nodes), 1)
    for _ in range(_BUILD_PASSES):
        for nodes in iter_batch_indices(vectors):
            candidates, _ = greedy_search(
                vectors, adjacency, vectors[nodes], np.tile(medoids, (len(nodes), 1))
            )
            adjacency[nodes] = robust_prune(
                vectors, nodes, np.hstack([candidates, adjacency[nodes]])
            )
        sources, slots = np.nonzero(adjacency != NO_NODE)
        by_rank = np.argsort(slots, kind="stable")
        reverse_edges = to_adjacency_table(
            adjacency[sources, slots][by_rank], sources[by_rank], n_nodes, 2 * DEGREE
        )
        for nodes in iter_batch_indices(vectors):
            adjacency[nodes] = robust_prune(
                vectors, nodes, np.hstack([adjacency[nodes], reverse_edges[nodes]])
            )
    return adjacency


def to_adjacency_table(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int, degree: int
) -> np.ndarray:
    """Convert an edge list to an adjacency table, keeping each source's first ``degree`` edges."""
    order = np.argsort(sources, kind="stable")
    slots = segment_positions(np.bincount(sources, minlength=n_nodes))
    adjacency = np.full((n_nodes, degree), NO_NODE)
    in_bounds = slots < degree
    adjacency[sources[order][in_bounds], slots[in_bounds]] = targets[order][in_bounds]
    return adjacency


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Select each node's neighbors nearest first, skipping candidates much closer to an already selected neighbor."""
    keys = np.sort(
        _pack_distance_keys(
            vectors,
            vectors[nodes],
            candidates,
            (candidates != NO_NODE) & (candidates != nodes[:, None]),
        )
    )
    candidates, distances = _unpack_distance_keys(keys)
    points = vectors.take(candidates, axis=0)
    occludes = (
        points @ points.transpose(0, 2, 1).copy()
        >= 1 - distances[:, None, :] / _PRUNING_ALPHA**2
    )
    eligible = (candidates != NO_NODE) & (np.diff(candidates, prepend=NO_NODE) != 0)
    batch_idx = np.arange(len(nodes))
    neighbors = np.full((len(nodes), DEGREE), NO_NODE)
    for slot in range(DEGREE):
        nearest = eligible.argmax(axis=1)
        neighbors[:, slot] = np.where(
            eligible[batch_idx, nearest], candidates[batch_idx, nearest], NO_NODE
        )
        eligible &= ~occludes[batch_idx, nearest]
        eligible[batch_idx, nearest] = False
    return neighbors


def greedy_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Beam-search from ``entry_points``, returning each query's approximate neighbors and their cosine similarities."""
    beam = np.full((len(queries), BEAM_WIDTH), _SENTINEL_KEY)
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[:, NO_NODE] = True
    active = np.arange(len(queries))
    candidates = entry_points
    while len(active):
        flat_idx = active[:, None] * visited.shape[1] + candidates
        candidate_keys = _pack_distance_keys(
            vectors, queries[active], candidates, ~visited.take(flat_idx)
        )
        visited.put(flat_idx, True)
        beam[active] = top_keys = np.sort(np.hstack([beam[active], candidate_keys]))[
            :, :BEAM_WIDTH
        ]
        unexpanded = top_keys & 1 == 0
        has_unexpanded = unexpanded.any(axis=1)
        active = active[has_unexpanded]
        slot = unexpanded.argmax(axis=1)[has_unexpanded]
        candidates = adjacency[_unpack_distance_keys(beam[active, slot])[0]]
        beam[active, slot] |= 1
    neighbors, distances = _unpack_distance_keys(beam)
    return neighbors, 1 - distances


def _pack_distance_keys(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Pack the cosine distance to each query, the node index and a spare low bit into keys that sort by distance."""
    distances = np.abs(
        1 - (vectors.take(nodes, axis=0) @ queries[:, :, None])[..., 0]
    ).astype(np.float32)
    return np.where(
        wanted,
        distances.view(np.int32).astype(np.int64) << 32 | nodes << 1,
        _SENTINEL_KEY,
    )


def _unpack_distance_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys.astype(np.int32) >> 1, (keys >> 32).astype(np.int32).view(np.float32)


def to_undirected_matrix(adjacency: np.ndarray) -> np.ndarray:
    """Return a symmetric boolean adjacency matrix that includes the shortcut edges."""
    n_nodes = len(adjacency)
    nodes = np.arange(len(adjacency))[:, None]
    matrix = np.zeros((n_nodes, n_nodes + 1), bool)
    matrix[nodes, np.hstack([adjacency, (nodes + _SHORTCUT_OFFSETS) % n_nodes])] = True
    return matrix[:, :n_nodes] | matrix[:, :n_nodes].T


def expand_range(
    vectors: np.ndarray,
    graph: np.ndarray,
    query: np.ndarray,
    frontier: np.ndarray,
    threshold: float,
):
    """Return ``frontier`` and all nodes reachable from it via nodes with query cosine similarity >= ``threshold``."""
    visited = np.zeros(len(vectors), bool)
    in_range = np.zeros(len(vectors), bool)
    while len(frontier):
        visited[frontier] = in_range[frontier] = True
        candidates = np.flatnonzero(graph[frontier].any(axis=0) & ~visited)
        visited[candidates] = True
        frontier = candidates[vectors[candidates] @ query >= threshold]
    return np.flatnonzero(in_range)
