"""An FM-index over one shard's word sequences, with search vectorized across query sequences.

Matching statistics follow Ohlebusch, Gog and Kügel (2010): extend the match to the left by backward search, and
on failure, shorten it on the right to the parent interval in the longest common prefix (LCP) array.
"""

import numpy as np

from eventmill.llm.arrays import segment_offsets

_SEPARATOR = 0
_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """Stores symbols less than ``alphabet`` as one packed bit vector per level (wavelet matrix layout)."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for level in range((alphabet - 1).bit_length()):
            bits = (symbols & (1 << level)) != 0
            words = np.packbits(
                np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
            ).view(np.uint64)
            ones_before = segment_offsets(np.bitwise_count(words))
            self.levels.append((words, ones_before, len(bits) - ones_before[-1]))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the number of entries less than each symbol, plus its occurrences before the position."""
        for level, (words, ones_before, n_zeros) in enumerate(self.levels):
            word_idx = positions >> 6
            rank1 = ones_before[word_idx] + np.bitwise_count(
                words[word_idx] & _LOW_BITS[positions & 63]
            )
            rank0 = positions - rank1
            positions = rank0 + (symbols >> level & 1) * (n_zeros + rank1 - rank0)
        return positions


class FMIndex:
    """Indexes sequences of symbols from 1 to ``alphabet - 1``. Each sequence belongs to one of ``documents``.

    Stores only the Burrows-Wheeler transform as a wavelet tree, the LCP intervals, and a range-minimum table over
    the documents of the sorted suffixes. The text and suffix array are discarded after construction.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        documents: np.ndarray,
        alphabet: int,
    ):
        text = np.insert(symbols, segment_offsets(lengths)[1:], _SEPARATOR)
        suffix_array, self.common = _build_suffix_and_lcp_arrays(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1], alphabet)
        self.opens = _previous_smaller(self.common)
        self.closes = self.size - _previous_smaller(self.common[::-1])[::-1]
        self.documents, doc_ranks = np.unique(documents, return_inverse=True)
        doc_ranks = doc_ranks.astype(np.min_scalar_type(len(self.documents)))
        self.earliest = _build_sparse_table(
            np.repeat(doc_ranks, lengths + 1)[suffix_array]
        )

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, doc_cutoffs: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position.

        Each sequence is matched only against indexed documents strictly less than its entry in ``doc_cutoffs``.
        """
        statistics = np.zeros(len(symbols), np.int64)
        offsets = segment_offsets(lengths)
        start, pos, cutoff = (
            offsets[:-1],
            offsets[1:] - 1,
            np.searchsorted(self.documents, doc_cutoffs),
        )
        low, high, match_len = (
            np.zeros_like(pos),
            np.full_like(pos, self.size),
            np.zeros_like(pos),
        )
        while len(active := np.flatnonzero(pos >= start)):
            start, pos, cutoff, low, high, match_len = (
                state[active] for state in (start, pos, cutoff, low, high, match_len)
            )
            new_low, new_high = self.transform.sorted_rank(
                symbols[pos].astype(np.int64), np.stack([low, high])
            )
            found = new_low < new_high
            found[found] = (
                self._earliest_in(new_low[found], new_high[found]) < cutoff[found]
            )
            resolved = found | (match_len == 0)
            boundary = np.where(self.common[low] >= self.common[high], low, high)
            low, high = np.where(found, new_low, self.opens[boundary]), np.where(
                found, new_high, self.closes[boundary]
            )
            match_len = np.where(found, match_len + 1, self.common[boundary])
            statistics[pos[resolved]] = match_len[resolved]
            pos = pos - resolved
        return statistics

    def _earliest_in(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self.earliest[level, low], self.earliest[level, high - (1 << level)]
        )


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the LCP array padded with a zero at each end.

    Each separator is treated as a unique symbol, so no comparison runs past the end of a sequence.
    """
    size, is_separator = len(text), text == _SEPARATOR
    keys = np.where(is_separator, np.cumsum(is_separator), text.astype(np.int64) + size)
    levels = []
    while True:
        suffix_array = np.argsort(keys)
        rank = np.empty(size, np.int32)
        rank[suffix_array] = segment_offsets(np.diff(keys[suffix_array]) != 0)
        if rank[suffix_array[-1]] == size - 1:
            break
        keys = rank.astype(np.int64) * size + np.roll(rank, -(1 << len(levels)))
        levels.append(rank)
    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(levels))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 if there is none. The first value must be zero."""
    previous = np.where(values > 0, np.arange(len(values)) - 1, 0)
    pending = np.flatnonzero(values > 0)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous.astype(np.int32)


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range-minimum sparse table: row ``k`` holds the minimum of the ``2**k`` values starting at each position."""
    table = np.tile(values, (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        table[level, :-half] = np.minimum(
            table[level - 1, :-half], table[level - 1, half:]
        )
    return table
