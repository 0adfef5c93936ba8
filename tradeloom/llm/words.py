"""Vectorized word tokenization and shingle hashing for batches of texts, backed by flat NumPy arrays."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    table = bytes(_SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


# Normalization modes, as translation tables that map every separator to a space. Non-ASCII bytes are left unchanged.
_WHITESPACE = b" \t\n\v\f\r"
PRESERVE_CASE = _build_translation_table(_WHITESPACE, lower_case=False)
LOWER_CASE = _build_translation_table(_WHITESPACE, lower_case=True)
LOWER_CASE_NO_PUNCTUATION = _build_translation_table(
    bytes(b for b in range(128) if not chr(b).isalnum()), lower_case=True
)


def ragged_range(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``counts[i]`` values starting at ``starts[i]``, ``step`` apart."""
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - step * offsets, counts) + np.arange(
        0, step * counts.sum(), step
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``, reading eight bytes at a time. Spans must be non-empty."""
    n_chunks = (ends - starts + 7) >> 3
    chunk_offsets = ragged_range(starts, n_chunks, step=8)
    remaining_bytes = (np.repeat(ends, n_chunks) - chunk_offsets).view(np.uint64)
    chunks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)[chunk_offsets]
    chunks <<= (8 - np.minimum(remaining_bytes, 8)) * 8
    prefix_sums = np.cumsum(_mix64(chunks + remaining_bytes * _HASH_MULTIPLIER))[
        np.cumsum(n_chunks) - 1
    ]
    return np.diff(prefix_sums, prepend=np.uint64(0))


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored in ``data`` with a single space after each word.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans the word indices ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], translation_table: bytes) -> "Words":
        normalized = np.frombuffer(
            b" ".join([*texts, b""]).translate(translation_table), np.uint8
        )
        in_word = normalized != _SPACE
        is_boundary = np.diff(in_word, prepend=False)
        source_starts, source_ends = np.flatnonzero(is_boundary).reshape(-1, 2).T
        lengths = source_ends - source_starts
        ends = np.cumsum(lengths + 1) - 1
        bounds = np.searchsorted(
            source_starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        return cls(
            normalized[in_word | is_boundary].tobytes(), ends - lengths, ends, bounds
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def _hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the signed hash, text index and position within the text of every shingle of ``length`` words."""
        n_windows = max(0, len(self.starts) - length + 1)
        hashes = self._hashes[:n_windows].copy()
        for offset in range(1, length):
            hashes *= _HASH_MULTIPLIER
            hashes += self._hashes[offset : offset + n_windows]
        shingle_counts = np.maximum(self.counts - length + 1, 0)
        text_indices = np.repeat(np.arange(len(shingle_counts)), shingle_counts)
        positions = ragged_range(0, shingle_counts)
        return (
            hashes[self.bounds[text_indices] + positions].view(np.int64),
            text_indices,
            positions,
        )

    def phrases(
        self, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[bytes]:
        """Return the space-joined words in each non-empty range of word positions, clipped to its text's bounds."""
        first_words = self.bounds[text_indices] + np.maximum(starts, 0)
        last_words = (
            self.bounds[text_indices] + np.minimum(ends, self.counts[text_indices]) - 1
        )
        data = self.data
        return [
            data[start:end]
            for start, end in zip(
                self.starts[first_words].tolist(), self.ends[last_words].tolist()
            )
        ]
