"""NumPy and Arrow helpers for ragged arrays, represented as flat values plus consecutive segment lengths."""

import unicodedata
from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class BoundedCache(dict):
    """Memoization cache for ``compute`` that evicts all entries on a miss once it has reached ``capacity``."""

    def __init__(self, compute: Callable, capacity: int):
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key: Hashable):
        if len(self) >= self.capacity:
            self.clear()
        self[key] = value = self.compute(key)
        return value

    def take(self, keys: np.ndarray) -> np.ndarray:
        """Return the integer values for an array of integer keys, looking up each distinct key once."""
        codes, unique_keys = pd.factorize(keys)
        return np.fromiter(
            map(self.__getitem__, unique_keys.tolist()), np.int64, len(unique_keys)
        )[codes]


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the rows of each segment. Empty segments sum to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    if len(values):
        sums[lengths > 0] = np.add.reduceat(
            values, segment_offsets(lengths)[:-1][lengths > 0]
        )
    return sums


def find_runs(
    mask: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index and segment-relative start and stop (exclusive) of each run of true values."""
    offsets = segment_offsets(lengths)
    continues_run = mask & np.roll(mask, 1)
    continues_run[offsets[:-1][lengths > 0]] = False
    starts = np.flatnonzero(mask & ~continues_run)
    ends = np.flatnonzero(mask & ~np.roll(continues_run, -1))
    run_segment_ids = segment_ids(np.diff(np.searchsorted(starts, offsets)))
    return (
        run_segment_ids,
        starts - offsets[run_segment_ids],
        ends + 1 - offsets[run_segment_ids],
    )


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``. An oversized element gets its own slice."""
    prefix_sums, start = segment_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(
        pa.array(segment_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each Arrow list, or zero for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def flatten_and_filter(
    lists: pa.ListArray, predicate: Callable[[pa.Array], pa.Array]
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements that match ``predicate`` and the match count per list."""
    elements = lists.flatten()
    mask = predicate(elements)
    counts = segment_sums(
        mask.to_numpy(zero_copy_only=False).astype(np.int64), list_lengths(lists)
    )
    return elements.filter(mask), counts


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened non-empty words and the word count per text."""
    return flatten_and_filter(
        pc.ascii_split_whitespace(texts),
        lambda words: pc.greater(pc.binary_length(words), 0),
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points of all texts and the code point count per text."""
    codepoints = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.int32)
    return codepoints, pc.utf8_length(texts).to_numpy().astype(np.int64)


def map_characters(
    codepoints: np.ndarray, func: Callable[[str, str], int], dtype: type
) -> np.ndarray:
    """Map code points through ``func(character, unicode_category)``, calling it once per distinct character."""
    counts = np.bincount(codepoints)
    lookup = np.zeros(len(counts), dtype)
    lookup[counts > 0] = [
        func(chr(code), unicodedata.category(chr(code)))
        for code in np.flatnonzero(counts)
    ]
    return lookup[codepoints]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * _ODD_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def hash_segments(codepoints: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each segment of code points."""
    return segment_sums(
        mix64(
            mix64(((segment_positions(lengths) + 1 << 21) + codepoints).view(np.uint64))
        ),
        lengths,
    )


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine each sliding window of ``size`` hashes into an n-gram hash."""
    return _sliding_reduce(hashes, size, lambda left, right: mix64(mix64(left) + right))


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``size`` values."""
    return _sliding_reduce(values, size, np.minimum)


def _sliding_reduce(
    values: np.ndarray,
    size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce all sliding windows in O(log size) passes by combining pairs of adjacent or overlapping windows."""
    width = 1
    while width < size:
        shift = min(width, size - width)
        values = combine(values[:-shift], values[shift:])
        width = width + shift
    return values
