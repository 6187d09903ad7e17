"""Substring deduplication: remove long word sequences found in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic, so shards are partitioned by content. Each word window
has an *anchor*, the minimum hash of its word n-grams, so identical windows have the same anchor. Consecutive windows
with the same anchor form a *passage*, which is routed to that anchor's shard. Hashes are used to route and
deduplicate passages; the spans to remove are determined by matching statistics over the actual words.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm import arrays
from eventmill.llm.documents import (
    DOC_KEY,
    order_to_id,
    select_with_doc_key,
    map_texts,
    read_documents,
    share,
    get_shuffle_partitions,
    text_or_empty,
    split_text_batches,
)
from eventmill.llm.fm_index import FMIndex
from eventmill.operators.joins import find_hot_keys_from_counts, salted_join
from eventmill.scratch import materialize

WORDS_PER_SHARD = 300_000
_ANCHOR_WORDS = 12
_WINDOWS_PER_PASSAGE = 64
_COMMON_RUN_USES = 400
_PASSAGES_PER_ANCHOR = 4_000
_BALANCING_SAMPLE = 0.02
_MAX_LISTED_HASHES = 1_000_000
_RESULT_SCHEMA = "n_words long, n_removed long, kept_text string, removed_spans array<struct<start: long, stop: long>>"

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, CASE WHEN place + 49 <= n_words THEN md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) END AS content
    FROM words
), judged AS (
    SELECT *, content IS NOT NULL AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


class _AnchorConfig(NamedTuple):
    """Settings for assigning anchors to windows. The two hash lists affect only shard balance, not the result."""

    window: int
    common_runs: pd.Index
    crowded_anchors: pd.Index

    def runs(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the 63-bit hash of the n-gram starting at each word."""
        return arrays.hash_ngrams(
            word_hashes, min(_ANCHOR_WORDS, self.window)
        ) >> np.uint64(1)

    def anchors(self, word_hashes: np.ndarray, window_hashes: np.ndarray) -> np.ndarray:
        """Return each window's anchor.

        Frequent n-grams, such as boilerplate, rank last. If the anchor is still a hot key, use the window hash.
        """
        ngram_hashes = self.runs(word_hashes)
        ngram_hashes[self.common_runs.get_indexer(ngram_hashes) >= 0] |= np.uint64(
            1 << 63
        )
        anchors = arrays.sliding_min(
            ngram_hashes, max(1, self.window - _ANCHOR_WORDS + 1)
        )
        return np.where(
            self.crowded_anchors.get_indexer(anchors) >= 0, window_hashes, anchors
        )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents and return word counts and a digest of each remaining text."""
    deduped = remove_repeated_spans(read_documents(spark, data_dir), min_words=50)
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 50, words_per_shard: int = WORDS_PER_SHARD
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Returns ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_text`` (the remaining words, joined by single spaces) and ``removed_spans`` (zero-based, half-open word
    ranges). Duplicates within a document, or across rows with the same id, are kept. A null text has no words.
    A row with a null id can have words removed but never causes removals from other rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    # Both joins with the texts read the same three columns, so they share one shuffle.
    texts = select_with_doc_key(docs, text_or_empty().alias("text"))
    spans = _find_duplicate_spans(texts, min_words, words_per_shard)
    doc_spans = spans.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    with_spans = texts.join(doc_spans.hint("shuffle_hash"), DOC_KEY, "left").withColumn(
        "doc_id", order_to_id("doc_order")
    )
    return map_texts(
        with_spans, _remove_spans, _RESULT_SCHEMA, keep=["doc_id"], also=["spans"]
    )


def _find_duplicate_spans(
    texts: DataFrame, min_words: int, words_per_shard: int
) -> DataFrame:
    """Find each document's word spans (``start``, ``stop``) that occur in an earlier document. Spans may overlap."""
    passages = materialize(
        _extract_passages(texts, _estimate_anchor_config(texts, min_words))
    )
    anchors = materialize(
        passages.groupBy("anchor")
        .agg(
            F.min("doc_order").alias("anchor_doc"),
            F.max("doc_order").alias("last"),
            F.count("*").alias("uses"),
        )
        .where(F.col("anchor_doc") < F.col("last"))
    )
    hot_keys = find_hot_keys_from_counts(anchors, ["anchor"], F.col("uses"))
    candidates = materialize(
        salted_join(
            passages, anchors.select("anchor", "anchor_doc"), ["anchor"], hot=hot_keys
        )
    )
    distinct_passages = materialize(
        candidates.groupBy("anchor", "content", "size", "anchor_doc")
        .agg(
            F.min(F.struct(*DOC_KEY, "offset")).alias("first"),
            F.max("doc_order").alias("last_doc"),
            F.count("*").alias("uses"),
        )
        .select("*", "first.*")
        .drop("first")
    )
    total_words = distinct_passages.agg(F.sum("size")).first()[0] or 0
    n_shards = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(total_words / words_per_shard),
    )
    matches = (
        _with_passage_words(distinct_passages, texts)
        .withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, min_words),
            "anchor long, content long, first_doc long, for_copies boolean, start long, stop long",
        )
    )
    hot_keys = find_hot_keys_from_counts(
        distinct_passages, ["anchor", "content"], F.col("uses")
    )
    return (
        salted_join(
            candidates.drop("size", "anchor_doc"),
            matches,
            ["anchor", "content"],
            hot=hot_keys,
        )
        .where(F.col("for_copies") == (F.col("doc_order") > F.col("first_doc")))
        .select(
            *DOC_KEY,
            *(
                (F.col("offset") + F.col(bound)).alias(bound)
                for bound in ("start", "stop")
            ),
        )
    )


def _estimate_anchor_config(texts: DataFrame, window_size: int) -> _AnchorConfig:
    """Estimate which anchors would overload a shard by sampling the input, as range partitioning does."""
    sample = texts.sample(_BALANCING_SAMPLE, seed=0)
    empty_index = pd.Index([], np.uint64)
    config = _AnchorConfig(window_size, empty_index, empty_index)

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            word_hashes = _hash_words(arrays.split_words(batch["text"])[0])
            yield pa.RecordBatch.from_pydict(
                {"anchor": config.runs(word_hashes).view(np.int64)}
            )

    def find_frequent_hashes(df: DataFrame, min_count: int) -> pd.Index:
        counts = (
            df.groupBy("anchor")
            .count()
            .where(F.col("count") >= min_count * _BALANCING_SAMPLE)
        )
        top_hashes = (
            counts.orderBy(F.desc("count"), "anchor")
            .limit(_MAX_LISTED_HASHES)
            .toArrow()
        )
        return pd.Index(top_hashes["anchor"].to_numpy().view(np.uint64))

    common_runs = find_frequent_hashes(
        sample.select("text").mapInArrow(hash_ngrams, "anchor long"), _COMMON_RUN_USES
    )
    passages = (
        _extract_passages(sample, config._replace(common_runs=common_runs))
        .select("anchor", "content")
        .distinct()
    )
    return _AnchorConfig(
        window_size, common_runs, find_frequent_hashes(passages, _PASSAGES_PER_ANCHOR)
    )


def _extract_passages(texts: DataFrame, config: _AnchorConfig) -> DataFrame:
    """Split texts into passages and return each passage's location, anchor and ``content`` hash."""
    broadcast_config = share(texts.sparkSession, config)
    min_words = config.window

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words, word_counts = arrays.split_words(batch["text"])
            word_hashes = _hash_words(words)
            window_counts = np.maximum(word_counts - min_words + 1, 0)
            row_idx, offset = arrays.segment_ids(
                window_counts
            ), arrays.segment_positions(window_counts)
            flat_idx = arrays.segment_offsets(word_counts)[row_idx] + offset
            window_hashes = arrays.hash_ngrams(word_hashes, min_words)
            anchors = broadcast_config.value.anchors(word_hashes, window_hashes)[
                flat_idx
            ]
            run_starts = np.flatnonzero(
                (offset == 0) | (anchors != np.roll(anchors, 1))
            )
            pos = (
                arrays.segment_positions(np.diff(run_starts, append=len(flat_idx)))
                % _WINDOWS_PER_PASSAGE
            )
            starts = np.flatnonzero(pos == 0)
            lengths = np.diff(starts, append=len(flat_idx))
            content_hashes = arrays.segment_sums(
                arrays.mix64(window_hashes[flat_idx] + pos.astype(np.uint64)), lengths
            )
            yield pa.RecordBatch.from_pydict(
                {name: batch[name].take(row_idx[starts]) for name in DOC_KEY}
                | {
                    "anchor": anchors[starts].view(np.int64),
                    "content": content_hashes.view(np.int64),
                }
                | {
                    "offset": offset[starts].astype(np.int32),
                    "size": (lengths + min_words - 1).astype(np.int32),
                }
            )

    schema = "doc_order long, text_hash long, anchor long, content long, offset int, size int"
    return texts.select(*DOC_KEY, "text").mapInArrow(split_into_passages, schema)


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return hashes[encoded.indices.to_numpy()]


def _with_passage_words(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the ``words`` of each distinct passage from the first document that contains it."""
    fields = ["anchor", "content", "anchor_doc", "last_doc"]
    doc_passages = passages.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct(*fields, "offset", "size")).alias("wanted")
    )
    all_words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    words = F.array_join(F.slice("all_words", F.col("offset") + 1, F.col("size")), " ")
    return (
        texts.join(doc_passages.hint("shuffle_hash"), DOC_KEY)
        .select(
            F.col("doc_order").alias("first_doc"),
            all_words.alias("all_words"),
            "wanted",
        )
        .select("first_doc", "all_words", F.inline("wanted"))
        .select(*fields, "first_doc", words.alias("words"))
    )


def _search_shard(shard: pa.Table, min_words: int) -> pa.Table:
    """Index a shard's passages, query the index with them, and return matches of at least ``min_words`` words.

    A passage is queried once for its first document, if its anchor occurs in an earlier document, and once for all
    of its later duplicates.
    """
    words, lengths = arrays.split_words(shard["words"].combine_chunks())
    encoded = words.dictionary_encode()
    symbols = encoded.indices.to_numpy() + 1
    first_doc, last_doc, anchor_doc = (
        shard[name].to_numpy() for name in ("first_doc", "last_doc", "anchor_doc")
    )
    index = FMIndex(symbols, lengths, first_doc, alphabet=len(encoded.dictionary) + 1)

    originals = np.flatnonzero(anchor_doc < first_doc)
    copies = np.flatnonzero(first_doc < last_doc)
    query_rows = np.concatenate([originals, copies])
    sizes = lengths[query_rows]
    queries = symbols[
        np.repeat(arrays.segment_offsets(lengths)[query_rows], sizes)
        + arrays.segment_positions(sizes)
    ]
    match_len = index.matching_statistics(
        queries, sizes, np.concatenate([first_doc[originals], first_doc[copies] + 1])
    )
    hits = np.flatnonzero(match_len >= min_words)
    query_idx, start, stop = arrays.find_runs(
        _interval_mask(hits, hits + match_len[hits], len(queries)), sizes
    )
    keys = shard.select(["anchor", "content", "first_doc"]).take(query_rows[query_idx])
    return pa.table(
        [*keys.columns, query_idx >= len(originals), start, stop],
        [*keys.column_names, "for_copies", "start", "stop"],
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list:
    words, n_words = arrays.split_words(texts)
    offset = np.repeat(arrays.segment_offsets(n_words)[:-1], arrays.list_lengths(spans))
    mask = _interval_mask(
        *(
            spans.flatten().field(name).to_numpy() + offset
            for name in ("start", "stop")
        ),
        len(words),
    )
    n_removed = arrays.segment_sums(mask.astype(np.int64), n_words)
    kept_text = pc.binary_join(
        arrays.to_list_array(words.filter(~mask), n_words - n_removed), " "
    )
    row_idx, start, stop = arrays.find_runs(mask, n_words)
    merged = pa.StructArray.from_arrays([start, stop], ["start", "stop"])
    return [
        n_words,
        n_removed,
        kept_text,
        arrays.to_list_array(merged, np.bincount(row_idx, minlength=len(texts))),
    ]


def _interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any of the half-open intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )
