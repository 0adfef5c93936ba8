"""Find the passages that each document repeats from earlier documents by hashing its sliding word windows."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tradeloom.llm.parcels import PackedRecordFormat
from tradeloom.llm.tasks import arrow_schema, map_batches, record_batch, text_slices
from tradeloom.llm.words import PRESERVE_CASE, Words

# Passages are split at multiples of this offset in the source document, so near-duplicates request the same ranges.
_MAX_WINDOWS_PER_PASSAGE = 256
# The part of a hash that selects its bucket is not serialized. With this many buckets, that saves a full byte.
_MIN_BUCKETS = 256

_PACKED_RECORDS_SCHEMA = "bucket long, parcel binary"
_POINTERS_SCHEMA = (
    "doc_id long, version long, first_id long, first_version long, start long, end long"
)

# Row indices of the window matrix, which has one column per window.
_HASH, _DOC, _VERSION, _POSITION, _RECURS = range(5)


@dataclass(frozen=True)
class RepeatedPassageFinder:
    """Finds passages repeated across documents by matching window hashes.

    ``ids`` and ``versions`` are the (min, max) bounds of ``doc_id`` and ``version``. Each task buffers the windows of
    one chunk of about ``share_bytes`` of text at a time.
    """

    window_words: int
    ids: tuple[int, int]
    versions: tuple[int, int]
    most_words: int
    share_bytes: int

    def passages(self, texts: DataFrame, n_bytes: int) -> DataFrame:
        """Return the word ranges in earlier documents that cover each document's repeated passages.

        ``texts`` must contain ``doc_id``, ``version`` and the UTF-8 text, in that order.
        """
        n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = max(
            math.ceil(n_bytes / self.share_bytes), _MIN_BUCKETS, 2 * n_partitions
        )
        packed_schema = arrow_schema(_PACKED_RECORDS_SCHEMA)
        pointers_schema = arrow_schema(_POINTERS_SCHEMA)

        def match_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                record_batch(columns, packed_schema)
                for columns in self._match(batches, n_buckets)
            )

        def chain_matches(table: pa.Table) -> pa.Table:
            return pa.table(
                record_batch(
                    self._chain(table["parcel"].combine_chunks()), pointers_schema
                )
            )

        # Chunk boundaries depend on row order, which must be deterministic across task retries.
        sorted_texts = texts.sortWithinPartitions("doc_id", "version")
        windows = map_batches(
            sorted_texts,
            partial(self._deal, n_buckets=n_buckets),
            _PACKED_RECORDS_SCHEMA,
        )
        matches = windows.groupBy("bucket").applyInArrow(
            match_windows, _PACKED_RECORDS_SCHEMA
        )
        return matches.groupBy("bucket").applyInArrow(chain_matches, _POINTERS_SCHEMA)

    def _window_format(self, n_buckets: int) -> PackedRecordFormat:
        return PackedRecordFormat(
            (
                (0, (2**64 - 1) // n_buckets),
                self.ids,
                self.versions,
                (0, self.most_words),
                (0, 1),
            )
        )

    @property
    def _match_format(self) -> PackedRecordFormat:
        shift_range = (-self.most_words, 2 * self.most_words + 1)
        return PackedRecordFormat(
            (
                self.ids,
                self.versions,
                self.ids,
                self.versions,
                shift_range,
                (0, self.most_words),
            )
        )

    def _shares(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffer, buffered_bytes = [], 0
        for keys, texts in text_slices(batches):
            words = Words.of(texts, PRESERVE_CASE)
            hashes, text_idx, positions = words.shingles(self.window_words)
            buffer.append(
                [
                    hashes,
                    *(key.to_numpy()[text_idx] for key in keys),
                    positions,
                    np.zeros_like(text_idx),
                ]
            )
            buffered_bytes += len(words.data)
            if buffered_bytes >= self.share_bytes:
                chunk = np.hstack(buffer)
                buffer = []
                buffered_bytes = 0
                yield chunk
        if buffer:
            yield np.hstack(buffer)

    def _deal(
        self, batches: Iterator[pa.RecordBatch], n_buckets: int
    ) -> Iterator[tuple]:
        """Partition windows by hash, emitting one per hash and chunk so that a hot hash can't skew its bucket.

        Occurrences in the chunk's later documents go to a separate bucket, together with the first occurrence.
        Repeats within the earliest document aren't shuffled: the first occurrence is flagged, and the Aho-Corasick
        scan finds the rest.
        """
        window_format = self._window_format(n_buckets)
        for windows in self._shares(batches):
            first, in_later_doc = _find_first_occurrences(windows)
            # A different text with the same id doesn't count as a later document, so its windows must be emitted too.
            is_repeat = (
                (first != np.arange(len(first)))
                & ~in_later_doc
                & (windows[_VERSION] == windows[_VERSION, first])
            )
            windows[_RECURS, first[is_repeat]] = 1
            deduplicated = windows.compress(~is_repeat & ~in_later_doc, axis=1)
            deduplicated[_HASH], buckets = np.divmod(
                deduplicated[_HASH].view(np.uint64), np.uint64(n_buckets)
            )
            yield window_format.pack(deduplicated, buckets.view(np.int64))
            if in_later_doc.any():
                chunk_bucket = n_buckets + int(windows.sum()) % (1 << 62)
                windows[_HASH] = first
                local_matches = windows.take(
                    np.union1d(np.flatnonzero(in_later_doc), first[in_later_doc]),
                    axis=1,
                )
                yield window_format.pack(
                    local_matches, np.full(local_matches.shape[1], chunk_bucket)
                )

    def _match(
        self, batches: Iterator[pa.RecordBatch], n_buckets: int
    ) -> Iterator[tuple]:
        """Match a bucket's windows to occurrences in earlier documents, and partition the matches by document.

        Any earlier occurrence is valid, so a large bucket is matched incrementally, retaining only unmatched windows.
        """
        window_format = self._window_format(n_buckets)
        buffer = []
        buffered_bytes = 0
        for batch in batches:
            if buffered_bytes >= 4 * self.share_bytes:
                unmatched, matches = self._pair_up(np.hstack(buffer), n_buckets)
                buffer, buffered_bytes = [unmatched], 0
                yield matches
            buffer.append(window_format.unpack(batch["parcel"]))
            buffered_bytes += batch.nbytes
        yield self._pair_up(np.hstack(buffer), n_buckets)[1]

    def _pair_up(self, windows: np.ndarray, n_buckets: int) -> tuple[np.ndarray, tuple]:
        first, in_later_doc = _find_first_occurrences(windows)
        _, ids, versions, positions, recurs = windows.compress(in_later_doc, axis=1)
        _, first_ids, first_versions, starts, _ = windows.take(
            first[in_later_doc], axis=1
        )
        # Only matches with the same shift are chained. A window that recurs within its document gets a unique shift.
        shifts = np.where(recurs, self.most_words + 1 + starts, positions - starts)
        buckets = (pd.util.hash_array(ids ^ versions) % np.uint64(n_buckets)).view(
            np.int64
        )
        matches = np.stack([ids, versions, first_ids, first_versions, shifts, starts])
        return windows.compress(~in_later_doc, axis=1), self._match_format.pack(
            matches, buckets
        )

    def _chain(self, packed_matches: pa.Array) -> list[np.ndarray]:
        matches = self._match_format.unpack(packed_matches)
        matches = matches[:, np.lexsort(matches[::-1])]
        starts = matches[-1]
        crosses_boundary = np.diff(starts // _MAX_WINDOWS_PER_PASSAGE) != 0
        breaks = (
            np.diff(matches[:-1]).any(axis=0) | (np.diff(starts) > 1) | crosses_boundary
        )
        *doc_keys, _, passage_starts = matches[:, np.r_[True, breaks]]
        return [
            *doc_keys,
            passage_starts,
            starts[np.r_[breaks, True]] + self.window_words,
        ]


def _find_first_occurrences(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, per window, the index of its hash's first occurrence and whether that is in an earlier document."""
    groups, unique_hashes = pd.factorize(windows[_HASH])
    dup_idx = np.flatnonzero(np.bincount(groups)[groups] > 1)
    dup_idx = dup_idx[
        np.lexsort(
            [
                *(windows[row, dup_idx] for row in (_POSITION, _VERSION, _DOC)),
                groups[dup_idx],
            ]
        )
    ]
    earliest_idx = dup_idx[np.diff(groups[dup_idx], prepend=-1) != 0]
    first = np.empty(len(unique_hashes), np.int64)
    first[groups] = np.arange(len(groups))
    first[groups[earliest_idx]] = earliest_idx
    first = first[groups]
    return first, windows[_DOC] > windows[_DOC, first]
