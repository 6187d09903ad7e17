"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm import arrays
from eventmill.llm.crf import LinearChainCRF, fit_crf
from eventmill.llm.documents import (
    DOC_KEY,
    is_held_out,
    select_with_doc_key,
    map_texts,
    read_documents,
    share,
    text_or_empty,
)
from eventmill.sources.tables import read_table, create_small_dataframe

(
    _LETTER,
    _CAPITAL,
    _DIGIT,
    _SPACE,
    _STOP,
    _EXCLAMATION,
    _PUNCTUATION,
    _SYMBOL,
    _OTHER,
) = _CLASSES = range(9)
_CHAR_CLASS_BY_CATEGORY = {
    "L": _LETTER,
    "M": _LETTER,
    "N": _DIGIT,
    "P": _PUNCTUATION,
    "S": _SYMBOL,
}
_LINES_PER_TRAINING_CHAIN = 100


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and 0/1 prediction, training on ``labels`` minus the held-out third."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("line_scores").alias("n_lines"),
        F.size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_docs: int = 8_000, max_lines: int = 100_000
) -> LinearChainCRF:
    """Fit a CRF on documents whose ``quality`` in ``labels`` is 0 or 1, ignoring null and conflicting labels.

    Samples at most ``max_docs`` whole documents and ``max_lines`` total lines, ordered by a hash of the document
    id. Lines inherit their document's label. Training chains cross document boundaries so that the model sees
    label transitions and can distinguish good and bad sections within a single text.
    """
    doc_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    n_lines = F.regexp_count(text_or_empty(), F.lit("\n")) + 1
    candidates = select_with_doc_key(docs, "doc_id", n_lines.alias("n_lines")).join(
        doc_labels.where(F.col("label").isin(0, 1)), "doc_id"
    )
    sampled = []
    for row in (
        candidates.distinct().orderBy(F.xxhash64("doc_order"), *DOC_KEY).take(max_docs)
    ):
        if row.n_lines <= max_lines:
            sampled.append((row.doc_order, row.text_hash, len(sampled), int(row.label)))
            max_lines -= row.n_lines
    sample_keys = create_small_dataframe(
        docs.sparkSession,
        sampled,
        "doc_order long, text_hash long, turn int, label int",
    )
    texts = (
        select_with_doc_key(docs, "text")
        .join(F.broadcast(sample_keys), DOC_KEY)
        .select("turn", "label", "text")
        .distinct()
    )

    def featurize_batch(batch: pa.Array) -> list:
        features, line_counts, _ = extract_line_features(batch)
        return [
            line_counts,
            arrays.to_list_array(features.ravel(), line_counts * features.shape[1]),
        ]

    train_set = map_texts(
        texts,
        featurize_batch,
        "n_lines long, features array<double>",
        ["turn", "label"],
    ).toArrow()
    train_set = train_set.sort_by("turn")
    line_labels = np.repeat(
        train_set["label"].to_numpy(), train_set["n_lines"].to_numpy()
    )
    n_features = extract_line_features(pa.array([""]))[0].shape[1]
    features = (
        train_set["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    chain_lengths = np.bincount(
        np.arange(len(line_labels)) // _LINES_PER_TRAINING_CHAIN
    )
    return fit_crf(features, line_labels, chain_lengths)


def score_quality(
    docs: DataFrame, model: LinearChainCRF, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute ``line_scores``, the probability that each line is good, and ``score``, their length-weighted mean.

    A line's weight is its character count plus one, so a null or empty text is scored as a single empty line.
    A model trained without labels scores everything 0.5.
    """
    broadcast_model = share(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> list:
        features, line_counts, line_lengths = extract_line_features(texts)
        line_scores = broadcast_model.value.marginals(features, line_counts)
        weights = line_lengths + 1.0
        scores = arrays.segment_sums(
            line_scores * weights, line_counts
        ) / arrays.segment_sums(weights, line_counts)
        return [scores.round(12), arrays.to_list_array(line_scores, line_counts)]

    return map_texts(docs, score_batch, "score double, line_scores array<double>", keep)


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-line feature matrix, the line count of each text, and the length of each line."""
    lines = pc.split_pattern(texts, "\n")
    line_counts = arrays.list_lengths(lines)
    code_points, lengths = arrays.code_points(lines.flatten())
    char_classes = arrays.map_characters(code_points, _classify_character, np.uint8)
    flat_idx = (
        np.repeat(np.arange(len(lengths)) * len(_CLASSES), lengths) + char_classes
    )
    class_counts = np.bincount(
        flat_idx, minlength=len(lengths) * len(_CLASSES)
    ).reshape(-1, len(_CLASSES))

    line_idx, start, stop = arrays.find_runs(char_classes != _SPACE, lengths)
    word_lengths = stop - start
    n_words = np.bincount(line_idx, minlength=len(lengths))
    offsets = arrays.segment_offsets(lengths)[line_idx]
    pos = arrays.segment_positions(n_words)
    first_class = char_classes[offsets + start]
    last_class = char_classes[offsets + stop - 1]
    word_hashes = arrays.hash_segments(
        code_points[char_classes != _SPACE], word_lengths
    )
    doc_word_hashes = arrays.mix64(
        word_hashes + arrays.segment_ids(line_counts)[line_idx].view(np.uint64)
    )
    trigram_hashes = arrays.hash_ngrams(np.pad(doc_word_hashes, (0, 2)), 3)
    word_flags = [
        word_lengths <= 3,
        word_lengths >= 15,
        first_class == _CAPITAL,
        first_class > _CAPITAL,
        last_class > _CAPITAL,
        pd.Index(word_hashes + line_idx.view(np.uint64)).duplicated(),
        pd.Index(trigram_hashes).duplicated(keep=False),
    ]
    line_flags = [
        (pos == 0) & (first_class == _CAPITAL),
        (pos == n_words[line_idx] - 1) & (last_class == _STOP),
    ]

    def count_per_line(flags: list[np.ndarray]) -> np.ndarray:
        return np.column_stack(
            [np.bincount(line_idx[flag], minlength=len(lengths)) for flag in flags]
        )

    ratios = np.hstack(
        [
            class_counts / np.maximum(lengths, 1)[:, None],
            count_per_line(word_flags) / np.maximum(n_words, 1)[:, None],
        ]
    )
    # Scale by log word count because ratios are more informative in longer lines.
    scale = np.log1p(n_words)[:, None] / 4
    features = [
        ratios,
        np.sqrt(ratios) * scale,
        count_per_line(line_flags),
        scale,
        n_words == 0,
        np.ones(len(lengths)),
    ]
    return np.column_stack(features), line_counts, lengths


def _classify_character(character: str, category: str) -> int:
    if character.isspace():
        return _SPACE
    if category in ("Lu", "Lt"):
        return _CAPITAL
    if character in ".?。":
        return _STOP
    if character == "!":
        return _EXCLAMATION
    if character in "#%&*/@\\_{}":
        return _SYMBOL
    return _CHAR_CLASS_BY_CATEGORY.get(category[0], _OTHER)
