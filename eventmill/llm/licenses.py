"""Detect licence texts and notices in documents in a single pass, without a shuffle.

Winnowed word-trigram fingerprints of the templates (Schleimer, Wilkerson and Aiken, 2003) form an inverted index.
Each hit gives a candidate template and a diagonal, and a banded local alignment along that diagonal scores the match.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm import arrays
from eventmill.llm.documents import map_texts, read_documents, share
from eventmill.llm.license_templates import LicenseTemplate, standard_templates

_NGRAM_SIZE = 3
_WINNOWING_WINDOW = 3
_MIN_FINGERPRINT_OVERLAP = 0.2
_MAX_BAND_WIDTH = 24
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_ALIGNMENT_CACHE_SIZE = 10_000
_MATCHES_SCHEMA = "matches array<struct<license: string, coverage: double, start: long, stop: long, n_words: long>>"


class _Alignment(NamedTuple):
    score: int
    n_words: int
    first: int
    last: int


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, its template coverage, and all matches with their spans."""
    scanned = scan_licenses(read_documents(spark, data_dir), standard_templates())
    best_match = F.get("matches", 0)
    return scanned.select(
        "doc_id",
        best_match["license"].alias("license"),
        F.coalesce(best_match["coverage"], F.lit(0.0)).alias("coverage"),
        F.size("matches").alias("n_matches"),
        "matches",
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate],
    min_coverage: float = 0.75,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the licence ``matches`` for each row, best first.

    A match is a span containing at least the fraction ``min_coverage`` of a template's words, in order, ignoring
    case, whitespace and punctuation. It has a ``license``, ``coverage``, ``n_words``, and the zero-based character
    offsets ``start`` and ``stop`` (exclusive). Overlaps are resolved by highest alignment score, then by shortest
    template, then by template order. A null or empty text has no matches.
    """
    broadcast_index = share(docs.sparkSession, TemplateIndex(templates, min_coverage))
    return map_texts(
        docs, lambda texts: [broadcast_index.value.scan(texts)], _MATCHES_SCHEMA, keep
    )


class TemplateIndex:
    """Template word hashes and an inverted index from winnowed fingerprints to (template id, position) postings."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self.min_coverage = min_coverage
        self.licenses = [template.license for template in templates]
        self.words = [
            _tokenize(pa.array([template.text]))[-1] for template in templates
        ]
        self.key_words = [
            set(_tokenize(pa.array([template.key_words]))[-1].tolist())
            for template in templates
        ]
        postings = defaultdict(list)
        self.fingerprint_counts = []
        for template_id, words in enumerate(self.words):
            if len(words) < _NGRAM_SIZE:
                raise ValueError(
                    f"A template needs {_NGRAM_SIZE} words: {templates[template_id].text!r}"
                )
            ngram_hashes = arrays.hash_ngrams(words, _NGRAM_SIZE)
            positions = winnow(ngram_hashes, _WINNOWING_WINDOW)
            self.fingerprint_counts.append(len(positions))
            for pos in positions.tolist():
                postings[ngram_hashes[pos]].append((template_id, pos))
        self.fingerprints = pd.Index(list(postings), np.uint64)
        self.postings = list(postings.values())
        self._alignments = arrays.BoundedCache(self._align, _ALIGNMENT_CACHE_SIZE)

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the licence matches for each text."""
        row_ids, starts, stops, words = _tokenize(texts)
        fingerprint_ids = self.fingerprints.get_indexer(
            arrays.hash_ngrams(words, _NGRAM_SIZE)
        )
        row_offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
        matches = [[] for _ in range(len(texts))]
        for row in np.unique(row_ids[np.flatnonzero(fingerprint_ids >= 0)]):
            row_slice = slice(row_offsets[row], row_offsets[row + 1])
            for template_id, (_, n_words, first, last) in self._best_alignments(
                words[row_slice], fingerprint_ids[row_slice]
            ):
                coverage = n_words / len(self.words[template_id])
                matches[row].append(
                    (
                        self.licenses[template_id],
                        coverage,
                        starts[row_slice][first],
                        stops[row_slice][last],
                        n_words,
                    )
                )
        return matches

    def _candidates(self, fingerprint_ids: np.ndarray) -> set[tuple[int, int]]:
        """Return candidate (template id, start word offset) pairs for templates with enough fingerprint overlap."""
        hits = [
            (text_pos, posting)
            for text_pos in np.flatnonzero(fingerprint_ids >= 0).tolist()
            for posting in self.postings[fingerprint_ids[text_pos]]
        ]
        hit_counts = Counter(
            template_id for template_id, _ in {posting for _, posting in hits}
        )
        return {
            (template_id, text_pos - template_pos)
            for text_pos, (template_id, template_pos) in hits
            if hit_counts[template_id]
            >= _MIN_FINGERPRINT_OVERLAP * self.fingerprint_counts[template_id]
        }

    def _best_alignments(
        self, words: np.ndarray, fingerprint_ids: np.ndarray
    ) -> list[tuple[int, _Alignment]]:
        matches = []
        for template_id, start in self._candidates(fingerprint_ids):
            template_length = len(self.words[template_id])
            band = min(_MAX_BAND_WIDTH, 2 + template_length // 4)
            region_start = max(0, start - band)
            region = words[region_start : start + template_length + band]
            if alignment := self._alignments[
                template_id, region.tobytes(), start - region_start, band
            ]:
                matches.append(
                    (
                        template_id,
                        alignment._replace(
                            first=region_start + alignment.first,
                            last=region_start + alignment.last,
                        ),
                    )
                )
        matches.sort(
            key=lambda match: (-match[1].score, len(self.words[match[0]]), match)
        )
        covered, selected = np.zeros(len(words), bool), []
        for template_id, alignment in matches:
            if not covered[alignment.first : alignment.last + 1].any():
                covered[alignment.first : alignment.last + 1] = True
                selected.append((template_id, alignment))
        return selected

    def _align(self, cache_key: tuple[int, bytes, int, int]) -> _Alignment | None:
        template_id, region_bytes, diagonal, band = cache_key
        region = np.frombuffer(region_bytes, np.uint64).tolist()
        required_words = self.key_words[template_id]
        if not required_words.issubset(region):
            return None
        score, matched_positions = banded_alignment(
            self.words[template_id].tolist(), region, diagonal, band
        )
        min_words = max(1, self.min_coverage * len(self.words[template_id]))
        if len(matched_positions) < min_words or not required_words.issubset(
            region[pos] for pos in matched_positions
        ):
            return None
        return _Alignment(
            score, len(matched_positions), matched_positions[0], matched_positions[-1]
        )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of each sliding window's minimum hash. Shorter input counts as one window."""
    windows = np.lib.stride_tricks.sliding_window_view(hashes, min(window, len(hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def banded_alignment(
    template: list, text: list, diagonal: int, band: int
) -> tuple[int, list[int]]:
    """Run Smith-Waterman within ``band`` of a diagonal. Return the best score and matched positions in ``text``."""
    empty_cell = best_cell = (0, None)
    prev_row = {}
    for template_pos, word in enumerate(template):
        row = {}
        for text_pos in range(
            max(0, template_pos + diagonal - band),
            min(len(text), template_pos + diagonal + band + 1),
        ):
            score, path = prev_row.get(text_pos - 1, empty_cell)
            cell = (
                (score + _MATCH, (text_pos, path))
                if text[text_pos] == word
                else (score + _MISMATCH, path)
            )
            for score, path in (
                prev_row.get(text_pos, empty_cell),
                row.get(text_pos - 1, empty_cell),
            ):
                if score + _GAP > cell[0]:
                    cell = (score + _GAP, path)
            if cell[0] > 0:
                row[text_pos] = cell
                best_cell = cell if cell[0] > best_cell[0] else best_cell
        prev_row = row
    matched_positions, path = [], best_cell[1]
    while path:
        text_pos, path = path
        matched_positions.append(text_pos)
    return best_cell[0], matched_positions[::-1]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start offset, stop offset and case-insensitive hash of every alphanumeric token."""
    code_points, lengths = arrays.code_points(texts)
    normalized = arrays.map_characters(
        code_points,
        lambda char, category: ord(char.lower()[0]) * (category[0] in "LMN"),
        np.int32,
    )
    row_ids, starts, stops = arrays.find_runs(normalized > 0, lengths)
    return (
        row_ids,
        starts,
        stops,
        arrays.hash_segments(normalized[normalized > 0], stops - starts),
    )
