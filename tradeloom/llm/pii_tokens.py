"""Tokenise a batch of documents and build the CRF features and skip edges used for PII detection."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from tradeloom.llm.crf import TokenGraph
from tradeloom.llm.spans import Span
from tradeloom.llm.words import hash_spans

LABELS = ("other", "email", "ip", "card", "phone", "name", "address", "id_number")

# Character bit flags. They are ORed over a token to give its shape, and between two tokens to describe the gap.
_UPPER, _LOWER, _DIGIT, _STARTS_UPPER = 1, 2, 4, 8
_N_SHAPES = 16
_SPACE, _LINE_BREAK, _STOP, _COMMA, _COLON, _DASH, _SIGN = (
    1 << bit for bit in range(7)
)
_N_GAPS = 128
_GAP_CHARACTERS = {
    " \t\xa0": _SPACE,
    "\n\r": _LINE_BREAK,
    ".!?": _STOP,
    ",;": _COMMA,
    ":=": _COLON,
    "-/()": _DASH,
}

_MAX_NUMBER_LENGTH = 17
_MAX_WORD_LENGTH = 3  # the length feature of longer words is clipped to this value
_SHORTEST_NAME, _SHORTEST_NUMBER = 2, 3
# Plural and possessive suffixes. A suffix after an apostrophe or a hyphen is already a separate token.
_SUFFIXES = ("es", "s")
_UNKNOWN, _OUTSIDE = 0, 1


@cache
def _character_features(code_point: int) -> tuple[int, int]:
    """Return a character's flags (gap bits above shape bits) and the low 16 bits of its lower-case code point."""
    character = chr(code_point)
    if character.isalnum():
        flags = (
            _UPPER if character.isupper() else _LOWER if character.isalpha() else _DIGIT
        )
    else:
        flags = _N_SHAPES * next(
            (flag for group, flag in _GAP_CHARACTERS.items() if character in group),
            _SIGN,
        )
    return flags, ord(character.lower()[0]) & 0xFFFF


@dataclass(frozen=True)
class Tokens:
    """The alphanumeric tokens of a batch of texts. Offsets are in code points, relative to each token's own text."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray  # hashes of the lower-cased tokens
    shapes: np.ndarray
    gaps: np.ndarray  # gap flags before each token, and after the last
    stems: list[
        tuple[np.ndarray, np.ndarray]
    ]  # per suffix, the indices of tokens ending in it and their stem hashes

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Tokens":
        code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        lookup = np.zeros((2, code_points.max(initial=0) + 1), np.uint16)
        lookup[0][code_points] = 1
        for code_point in np.flatnonzero(lookup[0]).tolist():
            lookup[:, code_point] = _character_features(code_point)
        flags = lookup[0][code_points]
        lowercased = lookup[1][code_points]

        token_bounds = np.flatnonzero(np.diff(flags < _N_SHAPES, prepend=False))
        starts, ends = token_bounds.reshape(-1, 2).T
        shapes, gaps_after = (
            np.bitwise_or.reduceat(flags, token_bounds)
            .astype(np.int32)
            .reshape(-1, 2)
            .T
        )
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        text_bounds = np.searchsorted(starts, offsets)
        text_ids = np.repeat(np.arange(len(texts)), np.diff(text_bounds))
        gaps = np.r_[0, gaps_after // _N_SHAPES].astype(np.int32)
        gaps[text_bounds] = _LINE_BREAK | _STOP
        encoded = lowercased.astype("<u2").tobytes()
        word_hashes = hash_spans(encoded, 2 * starts, 2 * ends)
        stems = []
        for suffix in _SUFFIXES:
            inflected = np.flatnonzero(ends - starts >= _SHORTEST_NAME + len(suffix))
            for offset_from_end, letter in enumerate(reversed(suffix), 1):
                inflected = inflected[
                    lowercased[ends[inflected] - offset_from_end] == ord(letter)
                ]
            stems.append(
                (
                    inflected,
                    hash_spans(
                        encoded,
                        2 * starts[inflected],
                        2 * (ends[inflected] - len(suffix)),
                    ),
                )
            )
        shapes = shapes + _STARTS_UPPER * (flags[starts] == _UPPER).astype(np.int32)
        return cls(
            text_ids,
            starts - offsets[text_ids],
            ends - offsets[text_ids],
            word_hashes,
            shapes,
            gaps,
            stems,
        )

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert per-text spans to token labels. If several spans overlap a token, the last takes precedence."""
        labels = np.zeros(len(self.texts), np.int32)
        text_bounds = np.searchsorted(self.texts, np.arange(len(spans) + 1)).tolist()
        for text_start, text_end, text_spans in zip(
            text_bounds, text_bounds[1:], spans
        ):
            for span in text_spans:
                start = np.searchsorted(
                    self.ends[text_start:text_end], span.start, side="right"
                )
                end = np.searchsorted(self.starts[text_start:text_end], span.end)
                labels[text_start + start : text_start + end] = LABELS.index(span.kind)
        return labels

    def spans(self, labels: np.ndarray, n_texts: int) -> list[list[Span]]:
        """Merge consecutive tokens with the same label into spans for each text, skipping the ``other`` label."""
        breaks = (np.diff(labels) != 0) | (np.diff(self.texts) != 0)
        run_starts, run_ends = (
            np.flatnonzero((labels > 0) & mask)
            for mask in (np.r_[True, breaks], np.r_[breaks, True])
        )
        spans_by_text = [[] for _ in range(n_texts)]
        for first, last in zip(run_starts, run_ends):
            span = Span(
                LABELS[labels[first]],
                int(self.starts[first]),
                int(self.ends[last]),
                learned=True,
            )
            spans_by_text[self.texts[first]].append(span)
        return spans_by_text

    def graph(
        self, vocabulary: pd.Index, pattern_spans: Sequence[Sequence[Span]]
    ) -> tuple[TokenGraph, int]:
        """Return the CRF token graph for the given vocabulary and pattern matches, and the number of features."""
        vocab_size = len(vocabulary) + 2
        shapes = self.shapes
        vocab_indices = vocabulary.get_indexer(self.words).astype(np.int32)
        word_ids = np.where(vocab_indices < 0, _UNKNOWN, vocab_indices + 2)
        gaps_before = self.gaps[:-1]
        gaps_after = self.gaps[1:]
        numeric = shapes & _DIGIT > 0
        capitalised = shapes & _STARTS_UPPER > 0
        lengths = np.minimum(
            self.ends - self.starts,
            np.where(numeric, _MAX_NUMBER_LENGTH, _MAX_WORD_LENGTH),
        )
        eligible = capitalised & (lengths >= _SHORTEST_NAME) | numeric & (
            lengths >= _SHORTEST_NUMBER
        )
        src, dst = self._skip_edges(eligible)
        skip_degrees = np.zeros(len(word_ids), np.int32)
        skip_degrees[src] += 1
        skip_degrees[dst] += 1

        def get_neighbour(
            values: np.ndarray, offset: int, fill_value: int
        ) -> np.ndarray:
            indices = np.arange(offset, len(values) + offset)
            in_same_text = (
                (self.texts.take(indices, mode="clip") == self.texts)
                & (indices >= 0)
                & (indices < len(values))
            )
            return np.where(in_same_text, values.take(indices, mode="clip"), fill_value)

        # Cues such as "Mr" or "phone" only apply to certain token types, so cross the word features with the type.
        token_types = 4 * capitalised + 2 * numeric + (gaps_before & _STOP > 0)
        # Capitalisation is a weak signal in headings and in runs of a repeated word.
        n_capitalised_neighbours = sum(
            get_neighbour(capitalised, offset, 0) for offset in (-3, -2, -1, 1, 2, 3)
        )
        repeats_previous = np.r_[
            False, self.words[1:] == self.words[:-1], False
        ].astype(np.int32)
        feature_groups = [
            *(
                (
                    get_neighbour(word_ids, offset, _OUTSIDE) * 8 + token_types,
                    vocab_size * 8,
                )
                for offset in (-2, -1, 0, 1, 2)
            ),
            (word_ids, vocab_size),
            (get_neighbour(word_ids, -1, _OUTSIDE), vocab_size),
            (lengths * _N_SHAPES + shapes, (_MAX_NUMBER_LENGTH + 1) * _N_SHAPES),
            (get_neighbour(shapes, -1, 0) * _N_SHAPES + shapes, _N_SHAPES**2),
            (get_neighbour(shapes, 1, 0) * _N_SHAPES + shapes, _N_SHAPES**2),
            (gaps_before * _N_SHAPES + shapes, _N_GAPS * _N_SHAPES),
            (gaps_after * _N_SHAPES + shapes, _N_GAPS * _N_SHAPES),
            (n_capitalised_neighbours, 7),
            (repeats_previous[:-1] + repeats_previous[1:], 3),
            # Repeat mentions are more informative for a rare word than for a common one such as "the".
            (skip_degrees * 4 + 2 * (vocab_indices < 0) + eligible, 12),
            (self.labels(pattern_spans), len(LABELS)),
        ]
        feature_offsets = np.cumsum([0, *(size for _, size in feature_groups)]).tolist()
        features = np.array(
            [
                values + offset
                for (values, _), offset in zip(feature_groups, feature_offsets)
            ]
        )
        return (
            TokenGraph(
                features, np.flatnonzero(np.diff(self.texts, prepend=-1)), src, dst
            ),
            feature_offsets[-1],
        )

    def _skip_edges(self, eligible: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Link each mention to the next mention of the same word, even if adjacent, giving fewer edges than tokens.

        If a word is eligible anywhere in a text, all its occurrences there are mentions, ignoring case and inflection.
        """
        text_ids = self.texts.astype(np.uint64)
        keys = self.words + text_ids
        eligible_keys = pd.Index(keys[eligible]).unique()
        surface_ids = eligible_keys.get_indexer(keys)
        group_ids = surface_ids.copy()
        for inflected, stem_hashes in self.stems:
            stem_ids = eligible_keys.get_indexer(stem_hashes + text_ids[inflected])
            group_ids[inflected[stem_ids >= 0]] = stem_ids[stem_ids >= 0]
        # Resolve stems transitively, e.g. "Williamses" -> "Williams" -> "William".
        roots = np.arange(len(eligible_keys))
        roots[surface_ids[eligible]] = group_ids[eligible]
        while (roots != roots[roots]).any():
            roots = roots[roots]

        mentions = np.flatnonzero(group_ids >= 0)
        group_ids[mentions] = roots[group_ids[mentions]]
        mentions = mentions[np.argsort(group_ids[mentions], kind="stable")]
        src, dst = mentions[:-1], mentions[1:]
        linked = (group_ids[src] == group_ids[dst]) & (text_ids[src] == text_ids[dst])
        return src[linked], dst[linked]
