"""Remove passages that already occur in an earlier document, using sharded Aho-Corasick automata.

1. Find repeated word windows by hash, and chain adjacent windows into passages.
2. Extract each passage's text from an earlier document, and shuffle it to the shards of the documents that repeat it.
3. Compile each shard's passages into automata, and scan all of the shard's documents with them.

Sharding is by document rather than by passage, so each text is scanned in only one shard and the work scales linearly
with the corpus. Only the automata decide what is removed, and they compare the actual words: a 64-bit hash collision
can cause a missed duplicate, but never an incorrect removal.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.corpus import text_or_empty
from tradeloom.llm.recurrence import RepeatedPassageFinder
from tradeloom.llm.tasks import (
    arrow_schema,
    split_by_size,
    decode_utf8,
    record_batch,
    utf8_text,
)
from tradeloom.llm.words import PRESERVE_CASE, Words
from tradeloom.operators.joins import lookup_join
from tradeloom.sources.scratch import materialize, materialize_and_release
from tradeloom.sources.sizing import MIB

WINDOW_WORDS = 13

_SHARDS_PER_BUCKET = 8
# Per-row overhead added to the text size, so that shards of empty texts are also bounded.
_ROW_BYTES = 16

_PASSAGE_KEY = ["first_id", "first_version", "start", "end"]
_PASSAGE_TEXT_SCHEMA = (
    "first_id long, first_version long, start long, end long, passage binary"
)
_RANGES_TYPE = "array<struct<start long, end long>>"
_RESULT_SCHEMA = f"doc_id long, version long, n_words long, n_removed long, removed {_RANGES_TYPE}, text string"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, shard_bytes: int = MIB // 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, ``removed`` word ranges and deduplicated ``text``.

    A word is removed if it is in a window of ``window_words`` consecutive words that also occurs verbatim in a document
    with a smaller id. Windows are matched against the original input, before any removal. The remaining words are
    joined by single spaces, and null text becomes an empty string. Repeats within a document, or between rows with the
    same id, are ignored. Rows with a null id are never matched. ``shard_bytes`` controls the shard size and does not
    affect the result.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    doc_id = F.col("doc_id").cast("long")
    size = F.octet_length(text_or_empty()).cast("long") + _ROW_BYTES
    aggregates = [
        F.count("*"),
        F.count_distinct(doc_id),
        F.min(doc_id),
        F.max(doc_id),
        F.sum(size),
        F.max(size),
    ]
    n_rows, n_ids, *ids, n_bytes, max_size = (
        value or 0 for value in docs.agg(*aggregates).first()
    )
    # The version distinguishes texts that share an id. If ids are unique, a constant avoids adding shuffle data.
    version, versions = (
        (F.lit(0), (0, 0))
        if n_ids == n_rows
        else (F.xxhash64(text_or_empty()), (-(2**63), 2**63 - 1))
    )
    texts = docs.select(
        doc_id.alias("doc_id"), version.cast("long").alias("version"), utf8_text()
    )

    finder = RepeatedPassageFinder(
        window_words,
        tuple(ids),
        versions,
        max_size // 2,
        shard_bytes * _SHARDS_PER_BUCKET,
    )
    deduplicate = partial(
        _deduplicate_passages, finder=finder, n_bytes=n_bytes, shard_bytes=shard_bytes
    )
    if n_ids == n_rows:
        return deduplicate(texts).drop("version")
    deduplicated = materialize(
        deduplicate(materialize(texts.distinct(), "distinct-texts")), "kept-words"
    )
    return lookup_join(
        texts.drop("utf8"), deduplicated, ["doc_id", "version"], null_safe=True
    ).drop("version")


def _deduplicate_passages(
    texts: DataFrame, finder: RepeatedPassageFinder, n_bytes: int, shard_bytes: int
) -> DataFrame:
    def shard_key(id_col: str = "doc_id", version_col: str = "version") -> Column:
        return F.pmod(
            F.xxhash64(id_col, version_col),
            F.lit(max(1, math.ceil(n_bytes / shard_bytes))),
        ).alias("shard")

    def cogroup_with_texts(
        other: DataFrame, func: Callable[[pa.Table, pa.Table], Sequence], ddl: str
    ) -> DataFrame:
        """Apply ``func`` per shard. Both calls partition the texts identically, so Spark reuses the shuffle."""
        schema = arrow_schema(ddl)
        sharded = texts.select(
            shard_key(), *(F.col(name).alias(name) for name in texts.columns)
        )
        cogrouped = sharded.groupBy("shard").cogroup(other.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda left, right: pa.table(record_batch(func(left, right), schema)), ddl
        )

    pointers = finder.passages(texts.filter("doc_id IS NOT NULL"), n_bytes)
    shard_refs = materialize_and_release(
        pointers.select(shard_key(), *_PASSAGE_KEY).distinct(), "recurring-passages"
    )
    requests = (
        shard_refs.select(*_PASSAGE_KEY)
        .distinct()
        .select(shard_key("first_id", "first_version"), *_PASSAGE_KEY)
    )
    extracted = cogroup_with_texts(requests, _extract_passages, _PASSAGE_TEXT_SCHEMA)
    # Each passage is sent to a shard at most once, regardless of how many documents repeat it.
    passages = shard_refs.join(extracted.hint("shuffle_hash"), _PASSAGE_KEY).select(
        "shard", "first_id", "passage"
    )
    return cogroup_with_texts(
        passages, partial(_scan_shard, automaton_bytes=shard_bytes), _RESULT_SCHEMA
    )


def _extract_passages(texts: pa.Table, requests: pa.Table) -> list:
    row_by_key = {
        key: row
        for row, key in enumerate(
            zip(texts["doc_id"].to_pylist(), texts["version"].to_pylist())
        )
    }
    first_ids, first_versions, starts, ends = columns = [
        requests[name].to_numpy() for name in _PASSAGE_KEY
    ]
    rows = np.array(
        [row_by_key[key] for key in zip(first_ids.tolist(), first_versions.tolist())],
        np.int64,
    )
    src_rows, text_idx = np.unique(rows, return_inverse=True)
    return [
        *columns,
        Words.of(texts["utf8"].take(src_rows).to_pylist(), PRESERVE_CASE).phrases(
            text_idx, starts, ends
        ),
    ]


def _build_automata(
    passages: pa.Table, automaton_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield byte-level automata that map each passage to its smallest known document id and its word count."""
    distinct = passages.group_by("passage", use_threads=False).aggregate(
        [("first_id", "min")]
    )
    phrases = distinct["passage"].to_pylist()
    first_ids = distinct["first_id_min"].to_pylist()
    for start, end in split_by_size(
        np.array([len(phrase) for phrase in phrases]), automaton_bytes
    ):
        automaton = ahocorasick.Automaton()
        for phrase, first_id in zip(phrases[start:end], first_ids[start:end]):
            automaton.add_word(
                f" {phrase.decode('latin-1')} ", (first_id, phrase.count(b" ") + 1)
            )
        automaton.make_automaton()
        yield automaton


def _scan_shard(texts: pa.Table, passages: pa.Table, automaton_bytes: int) -> list:
    ids = texts["doc_id"].to_pylist()
    words = Words.of(texts["utf8"].to_pylist(), PRESERVE_CASE)
    padded = " " + words.data.decode("latin-1")
    offsets = np.r_[words.starts, len(words.data)][words.bounds].tolist()
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    for automaton in _build_automata(passages, automaton_bytes):
        for doc_id, (start, end) in zip(ids, pairwise(offsets)):
            occurrences = (
                automaton.iter(padded[start : end + 1]) if doc_id is not None else ()
            )
            if matches := [
                (start + pos, n_words)
                for pos, (first_id, n_words) in occurrences
                if first_id < doc_id
            ]:
                end_offsets, lengths = np.array(matches).T
                ends = np.searchsorted(words.ends, end_offsets)
                np.add.at(coverage_deltas, ends - lengths, 1)
                np.add.at(coverage_deltas, ends, -1)
    is_removed = np.cumsum(coverage_deltas) > 0
    n_removed = []
    removed_ranges = []
    cleaned_texts = []
    for text_idx, (start, end) in enumerate(pairwise(words.bounds)):
        n_removed.append(int(is_removed[start:end].sum()))
        removed_ranges.append(
            list(zip(*_find_true_runs(is_removed[start:end]).tolist()))
        )
        starts, ends = _find_true_runs(~is_removed[start:end])
        cleaned_texts.append(b" ".join(words.phrases(text_idx, starts, ends)))
    return [
        ids,
        texts["version"].to_pylist(),
        words.counts,
        n_removed,
        removed_ranges,
        decode_utf8(cleaned_texts),
    ]


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return a two-row array with the start and exclusive end index of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
