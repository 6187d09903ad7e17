"""Near-duplicate detection with 64-bit SimHash fingerprints, joined on single-wildcard segment variants.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least one segment
differs by at most one bit. That segment matches either exactly or with the differing bit replaced by a wildcard,
so an equi-join on these variants has no false negatives.

With billions of fingerprints, thousands collide on each segment by chance. Join keys then also include a *guard*:
one piece of the next segment. By the pigeonring principle (Qin and Xiao, 2018), some matching segment and the next
one together differ by at most twice the mean per-segment distance. Using one more piece than that bound guarantees
that a piece matches exactly, so there are still no false negatives.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.llm import arrays
from eventmill.llm.documents import (
    DOC_KEY,
    order_to_id,
    select_with_doc_key,
    map_texts,
    read_documents,
    with_component_ids,
)
from eventmill.operators.components import merge_roots
from eventmill.operators.joins import find_hot_keys_from_counts, salted_join
from eventmill.scratch import materialize

FINGERPRINTS_PER_BLOCK = 1_000
UNGUARDED_FINGERPRINTS_PER_SEGMENT = 64
_HASH_SEED = 42
# Key layout, from the low bits: segment value (32 bits), segment index, wildcard position, piece index, guard.
_NUMBER_AT = 32
_WILDCARD_AT = 40
_PIECE_AT = 46
_GUARD_AT = 48
_GUARD_BITS = 15
_SHINGLES_PER_BATCH = 60_000
_PAIRS_PER_BATCH = 500_000


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint documents on 4-word shingles and group them transitively within Hamming distance 4."""
    groups = simhash_groups(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.select("doc_id", "fingerprint", "component_id", "kept")


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``doc_id``, ``fingerprint`` in hex, ``component_id``, ``kept``, ``component`` and the ``DOC_KEY`` columns.
    Fingerprints are linked when they differ in at most ``max_distance`` bits. ``component_id`` is the minimum id in
    the connected component (null if all ids are null), and ``kept`` flags the rows with that id. ``component``
    identifies the group by one of its fingerprints, so it does not rely on ids. A text that is null or has no words
    gets fingerprint zero and is linked like any other.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_batch(texts: pa.Array) -> list:
        return [
            [
                compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    hashed_docs = materialize(
        map_texts(
            select_with_doc_key(docs, "text"),
            fingerprint_batch,
            "node long",
            keep=DOC_KEY,
        )
    )
    nodes = materialize(
        hashed_docs.groupBy("node").agg(
            F.min("doc_order").alias("first_id"), F.count("*").alias("uses")
        )
    )
    edges = link_fingerprints(
        nodes.select(F.col("node").alias("fingerprint")), max_distance
    )
    hot_keys = find_hot_keys_from_counts(nodes, ["node"], F.col("uses"))
    return salted_join(
        hashed_docs, with_component_ids(nodes, edges), ["node"], hot=hot_keys
    ).select(
        order_to_id("doc_order").alias("doc_id"),
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        order_to_id("component_id").alias("component_id"),
        (F.col("doc_order") == F.col("component_id")).alias("kept"),
        "component",
        *DOC_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` group, the one with the minimum id, preserving all columns.

    Ties, such as duplicate rows, are broken by text hash and then by the remaining column values.
    """
    groups = simhash_groups(docs, shingle_words, max_distance).filter("kept")
    canonical_keys = (
        groups.groupBy("component")
        .agg(F.min(F.struct(*DOC_KEY)).alias("first"))
        .select("first.*")
    )
    candidates = select_with_doc_key(docs, F.struct("*").alias("row")).join(
        canonical_keys, DOC_KEY, "left_semi"
    )
    rank = F.row_number().over(
        Window.partitionBy(*DOC_KEY).orderBy(
            F.col("row").dropFields("text").cast("string")
        )
    )
    return (
        candidates.withColumn("rank", rank).filter(F.col("rank") == 1).select("row.*")
    )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the XXH64 hashes of the text's word shingles.

    Only A to Z are lowercased, and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False,
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
        "big",
        signed=True,
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    block_size: int = FINGERPRINTS_PER_BLOCK,
    guarded: bool | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance``.

    The input holds distinct ``fingerprint`` values. The join operates on blocks of about ``block_size`` fingerprints
    that share a segment, and each task reduces its verified pairs to a spanning forest, so a large near-duplicate
    cluster is never materialized as a table of all pairs. ``guarded`` keys give the same components with more rows
    and fewer comparisons. By default they are enabled when random collisions alone would put more than
    ``UNGUARDED_FINGERPRINTS_PER_SEGMENT`` fingerprints in a segment.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    n_segments = max(2, max_distance // 2 + 1)
    segments = list(pairwise(64 * i // n_segments for i in range(n_segments + 1)))
    if guarded is None:
        guarded = fingerprints.count() > UNGUARDED_FINGERPRINTS_PER_SEGMENT << (
            64 // n_segments
        )
    keys = _guarded_keys(segments, max_distance) if guarded else _segment_keys(segments)
    blocks = materialize(_build_blocks(fingerprints, keys, block_size))
    left, right = (
        _expand_wildcard_variants(blocks, segments, bit).alias(side)
        for bit, side in enumerate(("l", "r"))
    )
    lower_bound = F.expr(
        "bit_count((l.all_set & ~r.any_set) | (r.all_set & ~l.any_set))"
    )
    is_unique = F.expr(
        "l.segment != r.segment OR l.block < r.block OR (l.block = r.block AND size(l.members) > 1)"
    )
    pairs = left.join(
        right,
        (F.col("l.variant") == F.col("r.variant"))
        & is_unique
        & (lower_bound <= max_distance),
    )
    # All block pairs of a hot segment land in one task, so repartition before comparing to avoid skew.
    pairs = pairs.selectExpr("l.members AS left", "r.members AS right").repartition(
        "left", "right"
    )
    return pairs.mapInArrow(
        lambda batches: _verify_candidate_pairs(batches, max_distance), "a long, b long"
    )


def _extract_bits(start: int, width: int) -> Column:
    return F.shiftrightunsigned("fingerprint", start).bitwiseAND((1 << width) - 1)


def _segment_keys(segments: list[tuple[int, int]]) -> list[Column]:
    return [
        _extract_bits(start, stop - start) + (i << _NUMBER_AT)
        for i, (start, stop) in enumerate(segments)
    ]


def _guarded_keys(segments: list[tuple[int, int]], max_distance: int) -> list[Column]:
    """Combine each segment's key with each piece of the next segment, wrapping around from the last to the first."""
    n_pieces = 2 * max_distance // len(segments) + 1
    width = min(_GUARD_BITS, 64 // len(segments) // n_pieces)
    return [
        key
        + (piece << _PIECE_AT)
        + F.shiftleft(_extract_bits(next_start + piece * width, width), _GUARD_AT)
        for key, (next_start, _) in zip(
            _segment_keys(segments), [*segments[1:], segments[0]], strict=True
        )
        for piece in range(n_pieces)
    ]


def _build_blocks(
    fingerprints: DataFrame, keys: list[Column], block_size: int
) -> DataFrame:
    """Collect fingerprints into ``members`` by ``segment`` (a value of one of the ``keys``) and ``block``."""
    exploded = fingerprints.select(
        "fingerprint", F.explode(F.array(*keys)).alias("segment")
    )
    oversized = materialize(
        exploded.groupBy("segment").count().filter(F.col("count") > block_size)
    )
    with_counts = salted_join(
        exploded,
        oversized,
        ["segment"],
        "left",
        find_hot_keys_from_counts(oversized, ["segment"], F.col("count")),
    )
    block_id = F.pmod(
        F.xxhash64("fingerprint"),
        F.coalesce(F.ceil(F.col("count") / block_size), F.lit(1)),
    )
    return with_counts.groupBy("segment", block_id.alias("block")).agg(
        F.collect_list("fingerprint").alias("members"),
        F.bit_and("fingerprint").alias("all_set"),
        F.bit_or("fingerprint").alias("any_set"),
    )


def _expand_wildcard_variants(
    blocks: DataFrame, segments: list[tuple[int, int]], bit: int
) -> DataFrame:
    """Explode each block into its exact segment key plus a wildcard variant for each position equal to ``bit``.

    Segments that differ by one bit have a 0 and a 1 at that position, so joining the ``bit=0`` variants to the
    ``bit=1`` variants finds each such pair once.
    """
    segment_idx = F.shiftright(F.col("segment") % (1 << _WILDCARD_AT), _NUMBER_AT).cast(
        "int"
    )
    width = F.lit([stop - start for start, stop in segments])[segment_idx]

    def to_variant(pos: Column) -> Column:
        cleared = F.col("segment") - F.call_function(
            "shiftleft", F.lit(bit).cast("long"), pos
        )
        return cleared + (pos + 1) * (1 << _WILDCARD_AT)

    positions = F.filter(
        F.sequence(F.lit(0), width - 1), lambda pos: F.getbit("segment", pos) == bit
    )
    return blocks.withColumn(
        "variant",
        F.explode(F.array_append(F.transform(positions, to_variant), F.col("segment"))),
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left_sizes = arrays.list_lengths(batch["left"])
        right_sizes = arrays.list_lengths(batch["right"])
        for chunk in arrays.bounded_slices(left_sizes * right_sizes, _PAIRS_PER_BATCH):
            pair_counts = np.repeat(right_sizes[chunk], left_sizes[chunk])
            right_offsets = np.repeat(
                arrays.segment_offsets(right_sizes[chunk])[:-1], left_sizes[chunk]
            )
            left = np.repeat(batch["left"][chunk].flatten().to_numpy(), pair_counts)
            right = batch["right"][chunk].flatten().to_numpy()
            right = right[
                np.repeat(right_offsets, pair_counts)
                + arrays.segment_positions(pair_counts)
            ]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            nodes, pairs = np.unique(
                np.stack([left[is_match], right[is_match]], axis=1), return_inverse=True
            )
            roots = nodes[merge_roots(np.arange(len(nodes)), pairs.reshape(-1, 2))]
            yield pa.RecordBatch.from_pydict(
                {"a": roots[roots != nodes], "b": nodes[roots != nodes]}
            )
