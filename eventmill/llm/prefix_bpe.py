"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible: encoding the pair's bytes
in isolation yields the same two tokens. Each byte prefix therefore has exactly one valid last token, the one that
ends there and is compatible with the last token of the preceding prefix. A table of these last tokens encodes every
prefix at once, and stays valid when bytes are appended.
"""

import base64
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from eventmill.llm.arrays import (
    BoundedCache,
    to_list_array,
    list_lengths,
    segment_offsets,
    segment_sums,
)

# Pre-tokenization pattern used by public byte-level vocabularies. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHE_ENTRIES = 300_000
_MAX_CACHED_PAIRS = 600_000
_MAX_VECTORIZED_BYTES = 64
_TOKEN_BITS = 24
_CONTEXT_PIECES = 2


class PrefixEncoder:
    """A BPE encoder. ``ranks`` maps each token's bytes to its id, which is also its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if (
            any(bytes([byte]) not in ranks for byte in range(256))
            or max(ranks.values()) >> _TOKEN_BITS
        ):
            raise ValueError(
                f"A vocabulary needs a token for every byte, and ids below 2**{_TOKEN_BITS}"
            )
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self.spellings = [None] * (max(ranks.values()) + 1)
        for token_bytes, token in ranks.items():
            self.spellings[token] = token_bytes
        self.spelling_array = pa.array(self.spellings, pa.binary())
        # The automaton state is the longest suffix of the input so far that is a prefix of some token.
        self._stems = sorted(
            {
                token_bytes[:size]
                for token_bytes in ranks
                for size in range(len(token_bytes) + 1)
            }
        )
        self._states = {prefix: state for state, prefix in enumerate(self._stems)}
        self._longest = max(map(len, ranks))
        self._sizes = pc.binary_length(self.spelling_array).fill_null(0).to_numpy()
        self._endings = BoundedCache(self._longest_ending, _MAX_CACHE_ENTRIES)
        self._shorter = BoundedCache(self._next_shorter, _MAX_CACHE_ENTRIES)
        self._steps = BoundedCache(self._step, _MAX_CACHE_ENTRIES)
        self._fits = BoundedCache(self._pair_fits, _MAX_CACHED_PAIRS)

    @classmethod
    def from_lines(
        cls, lines: Iterable[str], pattern: str = SPLIT_PATTERN
    ) -> "PrefixEncoder":
        """Build an encoder from the lines of a rank file, each holding a base64-encoded token and its rank."""
        entries = (line.split() for line in lines if line.strip())
        return cls(
            {base64.b64decode(token_b64): int(rank) for token_b64, rank in entries},
            pattern,
        )

    def encode(self, text: str) -> pa.Array:
        """Encode a single text as token ids."""
        return self.encode_all([text]).flatten()

    def encode_all(self, texts: Iterable[str]) -> pa.ListArray:
        """Encode each text as token ids, treating special tokens as plain text. Duplicate pieces are encoded once."""
        pieces = pa.array(map(self.pattern.findall, texts), pa.list_(pa.string()))
        piece_dict = pieces.flatten().cast(pa.binary()).dictionary_encode()
        encoded = self._encode_pieces(piece_dict.dictionary).take(piece_dict.indices)
        return to_list_array(
            encoded.flatten(), segment_sums(list_lengths(encoded), list_lengths(pieces))
        )

    def extend(self, last_tokens: list[int], data: bytes) -> list[int]:
        """Extend the partial table ``last_tokens`` in place to cover every prefix of ``data``, and return it."""
        transitions = self._steps
        compatible = self._fits
        vocab = self.spellings
        n_encoded = len(last_tokens)
        state = 0
        for byte in data[max(0, n_encoded - self._longest) : n_encoded]:
            state = transitions[state << 8 | byte] >> _TOKEN_BITS
        for end, byte in enumerate(data[n_encoded:], n_encoded + 1):
            state, token = divmod(transitions[state << 8 | byte], 1 << _TOKEN_BITS)
            while (size := len(vocab[token])) < end and not compatible[
                last_tokens[-size] << _TOKEN_BITS | token
            ]:
                token = self._shorter[token]
            last_tokens.append(token)
        return last_tokens

    def read_back(self, last_tokens: list[int], data: bytes) -> list[int]:
        """Backtrack through ``last_tokens`` to encode ``data``. A piece in the vocabulary encodes as that one token."""
        if data in self.ranks:
            return [self.ranks[data]]
        tokens, end = [], len(data)
        while end:
            tokens.append(token := last_tokens[end - 1])
            end -= len(self.spellings[token])
        return tokens[::-1]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode many pieces with a vectorized ``read_back`` over their concatenated last-token tables."""
        lengths = pc.binary_length(pieces).to_numpy()
        offsets = segment_offsets(lengths)
        starts, ends = offsets[:-1], offsets[1:]
        last_tokens = self._fill_tables(
            b"".join(pieces.to_numpy(zero_copy_only=False)), starts, lengths
        )
        vocab_ids = pc.index_in(pieces, self.spelling_array).fill_null(-1).to_numpy()
        last_tokens[ends[vocab_ids >= 0] - 1] = vocab_ids[vocab_ids >= 0]
        is_token_end = np.zeros(len(last_tokens), np.int64)
        while (pending := ends > starts).any():
            starts, ends = starts[pending], ends[pending]
            is_token_end[ends - 1] = 1
            ends = ends - self._sizes[last_tokens[ends - 1]]
        return to_list_array(
            last_tokens[is_token_end > 0].astype(np.int32),
            segment_sums(is_token_end, lengths),
        )

    def _fill_tables(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Build last-token tables, vectorized across pieces. The few long pieces are finished with ``extend``."""
        byte_values = np.frombuffer(data, np.uint8)
        last_tokens = np.zeros(len(data), np.int64)
        active = np.arange(len(starts))
        states = np.zeros(len(starts), np.int64)
        for offset in range(min(lengths.max(initial=0), _MAX_VECTORIZED_BYTES)):
            has_more = lengths[active] > offset
            active = active[has_more]
            pos = starts[active] + offset
            states, last_tokens[pos] = np.divmod(
                self._steps.take(states[has_more] << 8 | byte_values[pos]),
                1 << _TOKEN_BITS,
            )
            while len(pos := pos[self._sizes[last_tokens[pos]] <= offset]):
                pos = pos[
                    self._fits.take(
                        last_tokens[pos - self._sizes[last_tokens[pos]]] << _TOKEN_BITS
                        | last_tokens[pos]
                    )
                    == 0
                ]
                last_tokens[pos] = self._shorter.take(last_tokens[pos])
        for piece_idx in np.flatnonzero(lengths > _MAX_VECTORIZED_BYTES):
            piece_slice = slice(
                starts[piece_idx], starts[piece_idx] + lengths[piece_idx]
            )
            last_tokens[piece_slice] = self.extend(
                last_tokens[piece_slice][:_MAX_VECTORIZED_BYTES].tolist(),
                data[piece_slice],
            )
        return last_tokens

    def _step(self, state_and_byte: int) -> int:
        """Return the next state (high bits) and the longest token ending there (low bits), packed into one int."""
        suffix = self._stems[state_and_byte >> 8] + bytes([state_and_byte & 255])
        while suffix not in self._states:
            suffix = suffix[1:]
        return self._states[suffix] << _TOKEN_BITS | self._endings[suffix]

    def _longest_ending(self, data: bytes) -> int:
        """Return the longest token that is a suffix of ``data`` and is reachable through BPE merges."""
        suffixes = (data[start:] for start in range(len(data)))
        return next(
            self.ranks[suffix]
            for suffix in suffixes
            if suffix in self.ranks and len(self._merged(suffix)) == 1
        )

    def _next_shorter(self, token: int) -> int:
        return self._endings[self.spellings[token][1:]]

    def _pair_fits(self, pair: int) -> bool:
        left, right = (
            self.spellings[token] for token in divmod(pair, 1 << _TOKEN_BITS)
        )
        return self._merged(left + right) == [left, right]

    def _merged(self, data: bytes) -> list[bytes]:
        """Run the reference BPE merge algorithm. Used only to check token reachability and pair compatibility."""
        get_rank = self.ranks.get
        sentinel_rank = len(self.spellings)
        parts = [data[pos : pos + 1] for pos in range(len(data))]
        ranks = [
            get_rank(left + right, sentinel_rank) for left, right in pairwise(parts)
        ]
        while ranks and (min_rank := min(ranks)) < sentinel_rank:
            pos = ranks.index(min_rank)
            parts[pos] += parts.pop(pos + 1)
            del ranks[pos]
            for pair_idx in range(max(pos - 1, 0), min(pos + 1, len(ranks))):
                ranks[pair_idx] = get_rank(
                    parts[pair_idx] + parts[pair_idx + 1], sentinel_rank
                )
        return parts


class _Piece(NamedTuple):
    data: bytes
    last: list[int]


class EncodedText:
    """A text stored with the last token of each byte prefix, so that edits can be re-encoded incrementally.

    Pass the ``last_tokens`` from a previous encoding of the same text to restore it without re-encoding.
    """

    def __init__(
        self,
        encoder: PrefixEncoder,
        text: str = "",
        last_tokens: list[int] | None = None,
    ):
        self.encoder, self.text = encoder, text
        self._starts, self._pieces, offset = [], [], 0
        for match in encoder.pattern.finditer(text):
            data = match[0].encode()
            piece_last_tokens = (
                last_tokens[offset : offset + len(data)]
                if last_tokens
                else encoder.extend([], data)
            )
            self._starts.append(match.start())
            self._pieces.append(_Piece(data, piece_last_tokens))
            offset += len(data)

    def ids(self) -> list[int]:
        """Return the token ids of the whole text."""
        return [
            token
            for piece in self._pieces
            for token in self.encoder.read_back(piece.last, piece.data)
        ]

    def last_tokens(self) -> list[int]:
        """Return one token per byte: the last token of the piece prefix ending at that byte."""
        return [token for piece in self._pieces for token in piece.last]

    def append(self, text: str) -> int:
        """Append ``text`` and return the number of bytes re-encoded."""
        return self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, stop: int, replacement: str) -> int:
        """Replace the characters from ``start`` to ``stop`` (exclusive) and return the number of bytes re-encoded.

        Pre-tokenization restarts shortly before the edit and stops at the first existing piece boundary after it.
        A piece whose start offset is unchanged reuses the last-token table for its unchanged prefix.
        """
        if not 0 <= start <= stop <= len(self.text):
            raise ValueError("The replaced span must lie inside the text")
        self.text = self.text[:start] + replacement + self.text[stop:]
        length_delta = len(replacement) - (stop - start)
        edit_idx = bisect_right(self._starts, start)
        first_idx, tail_idx = max(0, edit_idx - 1 - _CONTEXT_PIECES), len(self._starts)
        old_pieces = dict(
            zip(
                self._starts[first_idx:edit_idx],
                self._pieces[first_idx:edit_idx],
                strict=True,
            )
        )
        new_starts, new_pieces, n_encoded = [], [], 0
        for match in self.encoder.pattern.finditer(
            self.text, min(old_pieces, default=0)
        ):
            old_idx = bisect_left(self._starts, match.start() - length_delta)
            if match.start() - length_delta >= stop and self._starts[
                old_idx : old_idx + 1
            ] == [match.start() - length_delta]:
                tail_idx = old_idx
                break
            data = match[0].encode()
            old_piece = old_pieces.get(match.start(), _Piece(b"", []))
            prefix_length = len(commonprefix([old_piece.data, data]))
            new_starts.append(match.start())
            new_pieces.append(
                _Piece(data, self.encoder.extend(old_piece.last[:prefix_length], data))
            )
            n_encoded += len(data) - prefix_length
        self._starts[first_idx:] = new_starts + [
            offset + length_delta for offset in self._starts[tail_idx:]
        ]
        self._pieces[first_idx:tail_idx] = new_pieces
        return n_encoded
