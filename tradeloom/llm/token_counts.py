"""Exact token counts for a byte-level BPE tokenizer, using vectorized merges over ragged arrays.

The distinct pre-tokens of a slice of documents are stored in one flat symbol array. Each iteration merges the
lowest-ranked pair of every pre-token at once, and drops pre-tokens with no mergeable pair from further iterations.
Each symbol left after merging is one token.
"""

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tradeloom.llm.tasks import decode_utf8, map_texts
from tradeloom.sources.sizing import MIB

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SLICE_BYTES = 2 * MIB
_LETTER, _NUMBER, _OTHER, _WHITE_SPACE = range(4)
# Suffixes that form a separate pre-token together with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


@dataclass(frozen=True)
class BytePairModel:
    """A BPE model: the symbol id of each byte, plus the merge pairs and their resulting symbols in rank order."""

    byte_symbols: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    special_tokens: tuple[str, ...] = ()

    @classmethod
    def load(cls, path: str | None = None) -> "BytePairModel":
        """Load a ``tokenizers`` JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        return cls(
            np.array([vocabulary[character] for character in _byte_characters()]),
            pd.Index(
                [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
                np.int64,
            ),
            np.array([vocabulary[left + right] for left, right in merges], np.int64),
            tuple(
                sorted(
                    (token["content"] for token in config["added_tokens"]),
                    key=len,
                    reverse=True,
                )
            ),
        )

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the token count of each text. A special token counts as one token, and merges never cross it."""
        special_token_pattern = re.compile(
            "|".join(map(re.escape, self.special_tokens)) or "(?!)"
        )
        parts_by_text = [special_token_pattern.split(text) for text in texts]
        n_parts = np.array([len(parts) for parts in parts_by_text], np.int64)
        pre_tokens, part_ends = _pre_tokenize(
            [part for parts in parts_by_text for part in parts]
        )
        encoded = pre_tokens.dictionary_encode()
        unique_pre_tokens = encoded.dictionary.to_pylist()
        symbols = self.byte_symbols[
            np.frombuffer(b"".join(unique_pre_tokens), np.uint8)
        ]
        token_counts = self._merge(
            symbols, np.fromiter(map(len, unique_pre_tokens), np.int64)
        )
        cumulative_counts = np.r_[
            0, np.cumsum(token_counts[encoded.indices.to_numpy()])
        ]
        return (
            np.diff(cumulative_counts[part_ends[np.cumsum(n_parts) - 1]], prepend=0)
            + n_parts
            - 1
        )

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the rank of the pair starting at each position, or ``len(self.pairs)`` if it has no merge rule."""
        ranks = self.pairs.get_indexer(
            symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        )
        return np.where(ranks < 0, len(self.pairs), ranks)

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return the token count of each non-empty sequence concatenated in ``symbols``."""
        no_merge_rank = len(self.pairs)
        token_counts = lengths.copy()
        active_idx = np.arange(len(lengths))
        ranks = self._ranks(symbols, np.arange(len(symbols)))
        while len(active_idx):
            ends = np.cumsum(lengths)
            ranks[ends - 1] = no_merge_rank
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            can_merge = min_ranks < no_merge_rank
            keep_mask = np.repeat(can_merge, lengths)
            positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[positions] = self.merged[ranks[positions]]
            ranks[positions] = ranks[positions - 1] = -1
            keep_mask[positions + 1] = False
            active_idx = active_idx[can_merge]
            lengths = np.add.reduceat(keep_mask, ends - lengths)[can_merge]
            token_counts[active_idx] = lengths
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks(symbols, stale_positions)
        return token_counts


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position, starting from the left, in each run of overlapping pairs such as ``aaaaa``."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _check_supported(config: dict) -> None:
    pre_tok = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported = [
        config.get("normalizer"),
        pre_tok.get("type") != "ByteLevel"
        or pre_tok.get("add_prefix_space")
        or not pre_tok.get("use_regex", True),
        model.get("type") != "BPE",
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "only plain byte-level BPE is supported, without a normalizer, prefix space or word markers"
        )


def _byte_characters() -> list[str]:
    """Return each byte's vocabulary character: visible Latin-1 maps to itself, the rest in order from U+0100."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != ord(" ") else next(fallback_code_points))
        for b in range(256)
    ]


@cache
def _character_class(code_point: int) -> int:
    """Classify a code point using the ``tokenizers`` library, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    return next(
        (
            kind
            for kind, sample in samples.items()
            if len(split(sample + chr(code_point))) == 1
        ),
        _WHITE_SPACE,
    )


def _pre_tokenize(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of all texts as bytes, and the cumulative pre-token count at the end of each text.

    A pre-token is a run of characters of the same class. The last whitespace character before a word is split off, and
    is attached to that word if it is a plain space. An apostrophe that starts a pre-token is grouped with any
    contraction suffix that follows it.
    """
    joined = "".join(texts)
    text_ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[code_points] = 1
    unique_code_points = np.flatnonzero(class_lookup)
    class_lookup[unique_code_points] = [
        _character_class(code_point) for code_point in unique_code_points.tolist()
    ]
    classes = class_lookup[code_points]

    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.r_[0, text_ends]] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]
    is_whitespace = classes == _WHITE_SPACE
    before_word = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    is_boundary[before_word] = True
    is_boundary[before_word + 1] = code_points[before_word] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_text_start[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_boundary[positions + 1], is_boundary[positions + 1 + len(suffix)] = (
            False,
            True,
        )

    data = joined.encode()
    character_starts = np.flatnonzero(
        np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
    )
    offsets = character_starts[is_boundary]
    pre_tokens = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )
    return pre_tokens, np.searchsorted(offsets, character_starts[text_ends])


def count_tokens(docs: DataFrame, model: BytePairModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``. Both counts are 0 for null or empty text.

    No special tokens are added and no truncation is applied. The model, whose size is proportional to its vocabulary,
    is broadcast, so the executors don't need the tokenizer file. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_batch(texts: list[bytes]) -> list:
        return [
            [len(text) for text in texts],
            broadcast_model.value.count(decode_utf8(texts)),
        ]

    return map_texts(
        docs, ["doc_id"], count_batch, "n_bytes long, n_tokens long", _SLICE_BYTES
    )
