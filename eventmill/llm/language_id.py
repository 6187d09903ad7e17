"""Language identification with word-to-n-gram backoff (based on Jauhiainen, Lindén and Jauhiainen, 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word is scored by the
mean log frequency of its character n-grams, using the largest n for which at least one n-gram is in the model.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm import arrays
from eventmill.llm.documents import (
    is_held_out,
    map_texts,
    read_documents,
    share,
    text_or_empty,
    split_text_batches,
)
from eventmill.scratch import materialize

UNDETERMINED = "und"
_WORD_LEVEL = 0
_NGRAM_SIZES = (5, 4, 3, 2, 1)
_MIN_FEATURE_FREQUENCY = 1e-6
_UNSEEN_FEATURE_FREQUENCY = 1e-7
_COUNTS_SCHEMA = "lang string, level int, feature string, uses long"
_TEXT_BYTES_PER_BATCH = 3 << 20


@dataclass
class LanguageModel:
    """The vocabulary (``features``) and per-feature ``entries``, keyed by level (0 for words, else the n-gram size).

    Each entry holds a ``language`` in which the feature occurs and its log-frequency ``gain`` over an unseen feature.
    Entries are stored sparsely, so the model's size does not grow with the number of languages.
    """

    languages: list[str]
    features: dict[int, pa.Array]
    entries: dict[int, pa.ListArray]

    def identify(self, texts: pa.Array) -> list:
        """Return the most likely language and its confidence score for each text."""
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        chunks, chunk_counts = arrays.split_words(texts)
        encoded_chunks = chunks.dictionary_encode()
        words, word_counts = _extract_words(encoded_chunks.dictionary)
        scores, recognised = self._score_words(words)
        chunk_totals = arrays.segment_sums(
            np.column_stack([scores, recognised, np.ones(len(words))]), word_counts
        )
        row_ids = arrays.segment_ids(chunk_counts)
        chunk_ids = encoded_chunks.indices.to_numpy()
        *totals, n_recognised, n_words = (
            np.bincount(row_ids, column[chunk_ids], len(texts))
            for column in chunk_totals.T
        )
        # Words are not independent, so assume the evidence grows with the square root of the word count.
        logits = np.column_stack(totals) / np.sqrt(np.maximum(n_words, 1))[:, None]
        posterior = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        predictions = np.array(self.languages, object)[logits.argmax(axis=1)]
        return [
            np.where(n_words > 0, predictions, UNDETERMINED),
            posterior * n_recognised / np.maximum(n_words, 1),
        ]

    def _score_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-language scores and whether any of its features is in the vocabulary."""
        n_languages = len(self.languages)
        scores = np.zeros((len(words), n_languages))
        recognised = np.zeros(len(words), bool)
        for level in (_WORD_LEVEL, *_NGRAM_SIZES):
            pending = np.flatnonzero(~recognised)
            features, word_ids = _extract_features(words.take(pending), level)
            feature_ids = (
                pc.index_in(features, self.features[level]).fill_null(-1).to_numpy()
            )
            n_known = np.bincount(word_ids[feature_ids >= 0], minlength=len(pending))
            entries = self.entries[level].take(feature_ids[feature_ids >= 0])
            language_ids, gains = (
                field.to_numpy() for field in entries.flatten().flatten()
            )
            flat_indices = (
                np.repeat(
                    word_ids[feature_ids >= 0] * n_languages,
                    arrays.list_lengths(entries),
                )
                + language_ids
            )
            sums = np.bincount(flat_indices, gains, len(pending) * n_languages).reshape(
                -1, n_languages
            )
            scores[pending], recognised[pending] = (
                sums / np.maximum(n_known, 1)[:, None],
                n_known > 0,
            )
        return scores, recognised


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a confidence score, excluding the held-out third from training."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def fit_language_model(
    docs: DataFrame, docs_per_language: int = 5_000, max_features: int = 300_000
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of ``text`` per ``lang``. Rows with a null ``lang`` are ignored.

    About ``docs_per_language`` whole documents are sampled per language by hashing ``doc_id``. The model is
    broadcast, so it is capped at the ``max_features`` most frequent entries; rarer words back off to n-grams.
    """
    labelled = docs.filter(F.col("lang").isNotNull())
    labelled = labelled.select(
        "doc_id", F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    doc_counts = materialize(labelled.groupBy("lang").count())
    sample = labelled.join(doc_counts, "lang").filter(
        F.pmod(F.xxhash64("doc_id"), F.col("count")) < docs_per_language
    )
    word_counts = materialize(
        _sum_counts(
            sample.select("lang", "text").mapInArrow(_count_words, _COUNTS_SCHEMA)
        )
    )
    ngram_counts = _sum_counts(
        word_counts.withColumnRenamed("feature", "text").mapInArrow(
            _count_ngrams, _COUNTS_SCHEMA
        )
    )
    counts = word_counts.unionByName(materialize(ngram_counts))
    totals = materialize(
        counts.groupBy("lang", "level").agg(F.sum("uses").alias("total"))
    )
    frequent_features = (
        counts.join(totals, ["lang", "level"])
        .select(
            "lang",
            "level",
            "feature",
            (F.col("uses") / F.col("total")).alias("frequency"),
        )
        .filter(F.col("frequency") >= _MIN_FEATURE_FREQUENCY)
        .orderBy(F.desc("frequency"), "lang", "level", "feature")
    )
    return _build_model(materialize(frequent_features.limit(max_features)).toArrow())


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``lang_pred`` and a confidence ``score`` from 0 to 1 for each row, using only its text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Words in an unknown script lower the score, down to 0. Ties are broken by language sort order.
    """
    broadcast_model = share(docs.sparkSession, model)
    return map_texts(
        docs,
        lambda texts: broadcast_model.value.identify(texts),
        "lang_pred string, score double",
        keep,
        bytes_at_once=_TEXT_BYTES_PER_BATCH // max(1, len(model.languages) // 16),
    )


def _extract_words(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lower-cased words of all text chunks and the word count per chunk."""
    tokens = pc.split_pattern_regex(pc.utf8_lower(chunks), r"[^\pL\pM]+")
    return arrays.flatten_and_filter(
        tokens, lambda token: pc.match_substring_regex(token, r"\pL")
    )


def _extract_features(words: pa.Array, level: int) -> tuple[pa.Array, np.ndarray]:
    """Return word or n-gram features and each feature's word index. Spaces mark word boundaries in n-grams."""
    if level == _WORD_LEVEL:
        return words, np.arange(len(words))
    padded = pc.binary_join_element_wise("", words, "", " ") if level > 1 else words
    data = np.frombuffer("".join(padded.to_pylist()).encode(), np.uint8)
    boundaries = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)).astype(
        np.int32
    )
    characters = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    lengths = pc.utf8_length(padded).to_numpy()
    counts = np.maximum(lengths - level + 1, 0)
    word_ids = arrays.segment_ids(counts)
    starts = arrays.segment_offsets(lengths)[word_ids] + arrays.segment_positions(
        counts
    )
    return (
        pc.binary_join_element_wise(
            *(characters.take(starts + offset) for offset in range(level)), ""
        ),
        word_ids,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _TEXT_BYTES_PER_BATCH):
        chunks, counts = arrays.split_words(batch["text"])
        count_batches = _count_features(
            batch["lang"].take(arrays.segment_ids(counts)),
            _WORD_LEVEL,
            chunks,
            np.ones(len(chunks), np.int64),
        )
        for chunk_counts in count_batches:
            words, counts = _extract_words(chunk_counts["feature"])
            chunk_ids = arrays.segment_ids(counts)
            yield from _count_features(
                chunk_counts["lang"].take(chunk_ids),
                _WORD_LEVEL,
                words,
                chunk_counts["uses"].take(chunk_ids),
            )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _TEXT_BYTES_PER_BATCH):
        for size in _NGRAM_SIZES:
            ngrams, word_ids = _extract_features(batch["text"], size)
            yield from _count_features(
                batch["lang"].take(word_ids), size, ngrams, batch["uses"].take(word_ids)
            )


def _count_features(
    langs: pa.Array, level: int, features: pa.Array, counts: pa.Array | np.ndarray
) -> list[pa.RecordBatch]:
    table = pa.table({"lang": langs, "feature": features, "uses": counts})
    sums = table.group_by(["lang", "feature"], use_threads=False).aggregate(
        [("uses", "sum")]
    )
    columns = [
        sums["lang"],
        np.full(len(sums), level, np.int32),
        sums["feature"],
        sums["uses_sum"],
    ]
    return pa.table(columns, ["lang", "level", "feature", "uses"]).to_batches()


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "level", "feature").agg(F.sum("uses").alias("uses"))


def _build_model(entries: pa.Table) -> LanguageModel:
    languages = pc.unique(entries["lang"]).sort()
    model = LanguageModel(languages.to_pylist(), {}, {})
    for level in (_WORD_LEVEL, *_NGRAM_SIZES):
        level_entries = entries.filter(pc.equal(entries["level"], level)).sort_by(
            "feature"
        )
        features = level_entries["feature"].combine_chunks().dictionary_encode()
        fields = [
            pc.index_in(level_entries["lang"], languages).to_numpy(),
            np.log(level_entries["frequency"].to_numpy() / _UNSEEN_FEATURE_FREQUENCY),
        ]
        pairs = pa.StructArray.from_arrays(fields, ["language", "gain"])
        model.features[level] = features.dictionary
        model.entries[level] = arrays.to_list_array(
            pairs, np.bincount(features.indices.to_numpy())
        )
    return model
