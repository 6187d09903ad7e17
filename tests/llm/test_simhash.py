"""Tests for SimHash fingerprints and grouping against reference implementations. Inline test data is synthetic."""

import random
import re
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
import xxhash

from eventmill.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    link_fingerprints,
    simhash_dedup,
)
from eventmill.sources.tables import create_small_dataframe
from tests.llm.support import (
    create_documents_df,
    compute_component_ids,
    generate_text,
    words_of,
)
from tests.support import read_rows, collect_sorted_rows


def compute_reference_simhash(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "a b c",
        "a b c d",
        "a b c d e",
        "É é\x1cx\u00a0y Z\x0bz w",
        "ha " * 70_000,
        generate_text(0, 130_000),
    ],
    ids=range(9),
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert compute_fingerprint(text.encode(), 4) % 2**64 == compute_reference_simhash(
        text
    )


def assert_components_match_brute_force(spark, fingerprints, max_distance, **options):
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_small_dataframe(
        spark, zip(signed_fingerprints), "fingerprint long"
    )
    edges = [
        tuple(map(signed_fingerprints.index, edge))
        for edge in collect_sorted_rows(
            link_fingerprints(fingerprints_df, max_distance, **options)
        )
    ]
    assert compute_component_ids(len(fingerprints), edges) == compute_component_ids(
        len(fingerprints), find_pairs_within_distance(fingerprints, max_distance)
    )


@pytest.mark.parametrize("guarded", [False, True])
@pytest.mark.parametrize(
    ("distance", "block_size"), [(0, 100), (3, 100), (4, 3), (4, 1_000), (7, 10)]
)
def test_connected_components_match_brute_force(spark, distance, block_size, guarded):
    rng, fingerprints = random.Random(distance), set()
    for base in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]:
        for _ in range(300 if base == 0 else 4):
            fingerprints.add(
                base
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.randrange(distance + 2))
                )
            )
    assert_components_match_brute_force(
        spark, sorted(fingerprints), distance, block_size=block_size, guarded=guarded
    )


@pytest.mark.parametrize("guarded", [False, True])
def test_links_isolated_pairs_regardless_of_differing_bit_positions(spark, guarded):
    rng, fingerprints = random.Random(0), []
    for segments in combinations_with_replacement(range(9), 4):
        bits = [
            7 * segment + bit
            for segment in set(segments)
            for bit in rng.sample(range(7), segments.count(segment))
        ]
        fingerprints += [
            base := rng.getrandbits(64),
            base ^ sum(1 << bit for bit in bits),
        ]
    assert_components_match_brute_force(spark, fingerprints, 4, guarded=guarded)


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    cluster_rows = [[1 << a | 1 << b] for a, b in combinations(range(63), 2)]
    assert link_fingerprints(
        create_small_dataframe(spark, cluster_rows, "fingerprint long"), 4
    ).count() < 25 * len(cluster_rows)


def test_keeps_one_row_per_near_duplicate_group(spark):
    long_text = generate_text(1, 4_000)
    short_text = generate_text(2, 300)
    null_id_text = generate_text(3, 300)
    rows = [
        (9, long_text),
        (4, f"{long_text} more"),
        (5, short_text),
        (5, short_text),
        (None, short_text.upper()),
        (None, null_id_text),
        (None, null_id_text),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, [*rows, (2, None), (1, " ")])
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (1, " "),
        (4, f"{long_text} more"),
        (5, short_text),
        (None, null_id_text),
    ]


def test_query_matches_brute_force(spark, sample_dir):
    docs = sorted(
        (row["doc_id"], compute_reference_simhash(row["text"]))
        for row in read_rows(sample_dir, "documents")
    )
    roots = compute_component_ids(
        len(docs),
        find_pairs_within_distance([fingerprint for _, fingerprint in docs], 4),
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", docs[root][0])
        for (doc_id, fingerprint), root in zip(docs, roots, strict=True)
    ]
    assert (
        collect_sorted_rows(
            simhash_dedup(spark, sample_dir), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )
