"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles. A passage that contains m of a window's n shingles must
contain at least one of any n - m + 1 of them, so only that many (the prefix) need to be joined. Choosing the shingles
that are rarest in the corpus keeps the candidate set small, however common the window's other phrases are. Length and
position filters prune it further, and the rest are verified word by word, so hash collisions cannot cause a match.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.llm.corpus import (
    BROADCAST_BYTES,
    ROW_KEY,
    bind,
    row_key,
    drop_rejected_rows,
)
from tradeloom.llm.tasks import (
    decode_utf8,
    map_batches,
    map_texts,
    text_slices,
    utf8_text,
)
from tradeloom.llm.words import LOWER_CASE_NO_PUNCTUATION, Words
from tradeloom.operators.joins import lookup_join
from tradeloom.sources.scratch import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
CONTAMINATED_PERCENT = 5

# Cap the Bloom filter at 32 MiB. More shingles than cells means more false positives, which the join removes.
_MOST_FILTER_CELLS = 1 << 22
_BIT_SHIFTS, _CELL_SHIFT = (8, 14, 20, 26), 32

_WINDOWS = "windows array<struct<window string, length int, shingles array<long>>>"
_PROBES = (
    "n_words long, probes array<struct<shingle long, position long, context string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
    contaminated_percent: float = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Return ``ROW_KEY``, ``n_words``, ``matches``, ``n_hit``, ``item_ids`` and a ``contaminated`` flag for each row.

    ``benchmark`` has ``item_id`` and ``text``. Words are compared after lowercasing A-Z and removing ASCII punctuation.
    A window is ``window_words`` consecutive words of an item, or all of a shorter item. A passage of the same length
    matches if it has at least ``min_containment`` of the window's shingles at the same offsets; 1 means an exact match.
    ``matches`` are ranges of word positions, end exclusive, and ``n_hit`` is the number of words they cover.
    A document is contaminated if it has a match and at least ``contaminated_percent`` of its words are covered.

    Items without words match nothing. Duplicate items count once. An item with a null id can match, but is omitted
    from ``item_ids``.
    """
    if window_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "window_words must be positive, and min_containment above 0 and at most 1"
        )
    item_windows = map_texts(
        benchmark,
        ["item_id"],
        partial(_extract_windows, window_words=window_words),
        _WINDOWS,
    )
    windows = materialize(
        item_windows.select("item_id", F.inline("windows")), "benchmark-windows"
    )
    window_lengths = windows.agg(F.collect_set("length")).first()[0]
    lengths = sorted({min(n, SHINGLE_WORDS) for n in window_lengths})
    reach = max(window_lengths, default=1) - 1

    prefixes = materialize(
        _build_prefix_index(docs, windows, lengths, min_containment), "window-prefixes"
    )
    extract_probes = partial(
        _extract_probes,
        wanted=_build_bloom_filter(prefixes),
        lengths=lengths,
        reach=reach,
    )
    doc_probes = materialize(
        map_texts(docs, row_key(), extract_probes, _PROBES), "probes"
    )

    join = partial(lookup_join, how="inner", broadcast_bytes=BROADCAST_BYTES)
    candidates = join(
        doc_probes.select(*ROW_KEY, "n_words", F.inline("probes")),
        prefixes,
        ["shingle"],
    )
    matches = materialize(_verify_candidates(candidates, reach), "benchmark-matches")
    per_document = join(
        matches, windows.select("window", "item_id").distinct(), ["window"]
    ).groupBy(*ROW_KEY)
    doc_matches = per_document.agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("matches"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    doc_matches = materialize(doc_matches, "contaminated-documents")
    rows = join(
        doc_probes.drop("probes"), doc_matches, ROW_KEY, how="left", null_safe=True
    )
    rows = rows.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("matches", "item_ids")}
    )
    n_hit = F.col("n_hit")
    contaminated = (n_hit > 0) & (
        100 * n_hit >= contaminated_percent * F.col("n_words")
    )
    return rows.withColumn(
        "n_hit", _count_covered_positions(F.col("matches"))
    ).withColumn("contaminated", contaminated)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags with the given ``options``, preserving all columns."""
    flags = find_contamination(docs, benchmark, **options).select(
        *ROW_KEY, "contaminated"
    )
    return drop_rejected_rows(
        docs, materialize(flags, "contamination-verdicts"), F.col("contaminated")
    )


def _extract_windows(items: list[bytes], window_words: int) -> list[list]:
    def extract_item_windows(text: bytes) -> list[tuple]:
        words = Words.of([text], LOWER_CASE_NO_PUNCTUATION)
        length = min(window_words, len(words.starts))
        if not length:
            return []
        shingle_words = min(length, SHINGLE_WORDS)
        hashes = words.shingles(shingle_words)[0].tolist()
        n_shingles = length - shingle_words + 1
        starts = np.arange(len(words.starts) - length + 1)
        phrases = decode_utf8(
            words.phrases(np.zeros_like(starts), starts, starts + length)
        )
        return [
            (phrase, length, hashes[start : start + n_shingles])
            for start, phrase in enumerate(phrases)
        ]

    return [[extract_item_windows(text) for text in items]]


def _build_prefix_index(
    docs: DataFrame, windows: DataFrame, lengths: Sequence[int], min_containment: float
) -> DataFrame:
    """Return each distinct window's prefix (its rarest shingles), excluding shingles absent from the corpus."""
    shingles = windows.dropDuplicates(["window"]).select(
        "window",
        "length",
        F.greatest(
            F.lit(1), F.ceil(F.round(F.size("shingles") * min_containment, 9))
        ).alias("needed"),
        F.size("shingles").alias("n_shingles"),
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    bloom_filter = _build_bloom_filter(
        windows.select(F.explode("shingles").alias("shingle"))
    )
    count_shingles = partial(_count_shingles, wanted=bloom_filter, lengths=lengths)
    partial_counts = map_batches(
        docs.select(utf8_text()), count_shingles, "shingle long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")), "shingle-counts"
    )
    with_counts = lookup_join(
        shingles, counts, ["shingle"], broadcast_bytes=BROADCAST_BYTES
    )
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("n"), "shingle", "offset"
    )
    ranked = with_counts.withColumn("rank", F.row_number().over(by_frequency))
    return ranked.filter("rank <= n_shingles - needed + 1 AND n IS NOT NULL").drop(
        "rank", "n"
    )


def _build_bloom_filter(shingles: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of the ``shingle`` column, so irrelevant corpus shingles can be dropped map-side."""
    cells = np.zeros(
        min(_MOST_FILTER_CELLS, 4 << shingles.count().bit_length()), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    cell_index = F.expr(f"shiftright(shingle, {_CELL_SHIFT}) & {len(cells) - 1}").alias(
        "cell"
    )
    cell_masks = (
        shingles.groupBy(cell_index)
        .agg(F.expr(f"bit_or({mask_sql})").alias("bits"))
        .toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(cells)


def _filter_shingles(
    words: Words, cells: np.ndarray, lengths: Sequence[int]
) -> np.ndarray:
    """Return a 3 x n array of the hashes, text indices and positions of the shingles that pass the Bloom filter."""
    hits = [np.empty((3, 0), np.int64)]
    for length in lengths:
        hashes, text_indices, positions = words.shingles(length)
        cell_masks = cells[(hashes >> _CELL_SHIFT) & (len(cells) - 1)]
        passing = np.flatnonzero(cell_masks)
        for shift in _BIT_SHIFTS:
            passing = passing[
                (cell_masks[passing] >> ((hashes[passing] >> shift) & 63)) & 1 == 1
            ]
        hits.append([hashes[passing], text_indices[passing], positions[passing]])
    return np.hstack(hits)


def _count_shingles(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast, lengths: Sequence[int]
) -> Iterator[tuple]:
    for _, texts in text_slices(batches):
        hashes = _filter_shingles(
            Words.of(texts, LOWER_CASE_NO_PUNCTUATION), wanted.value, lengths
        )[0]
        yield np.unique(hashes, return_counts=True)


def _extract_probes(
    texts: list[bytes], wanted: Broadcast, lengths: Sequence[int], reach: int
) -> list:
    """Return each text's word count and its shingles that pass the Bloom filter ``wanted``.

    Each shingle includes up to ``reach`` words of context on either side of its start.
    """
    words = Words.of(texts, LOWER_CASE_NO_PUNCTUATION)
    hits = _filter_shingles(words, wanted.value, lengths)
    hashes, text_indices, positions = hits[:, np.argsort(hits[1], kind="stable")]
    contexts = pa.array(
        decode_utf8(
            words.phrases(text_indices, positions - reach, positions + reach + 1)
        ),
        pa.string(),
    )
    probes = pa.StructArray.from_arrays(
        [hashes, positions, contexts], ["shingle", "position", "context"]
    )
    return [
        words.counts,
        pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), probes
        ),
    ]


def _verify_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Keep the candidates whose window fits within the document and meets the containment threshold."""
    aligned = candidates.withColumn("start", F.expr("position - offset")).withColumn(
        "end", F.expr("start + length")
    )
    in_bounds = F.expr("length <= n_words AND start >= 0 AND end <= n_words")
    doc_span = F.expr(
        f"slice(split(context, ' '), int(least(position, {reach}) - offset + 1), length)"
    )

    def count_overlap(passage: Column, window: Column) -> Column:
        width = F.col("length") - F.col("n_shingles") + 1
        positions = F.sequence(F.lit(1), "n_shingles")
        return F.size(
            F.filter(
                positions,
                lambda pos: F.slice(passage, pos, width) == F.slice(window, pos, width),
            )
        )

    overlap = bind(
        doc_span,
        lambda passage: bind(
            F.split("window", " "), lambda window: count_overlap(passage, window)
        ),
    )
    return aligned.filter(F.when(in_bounds, overlap >= F.col("needed"))).select(
        *ROW_KEY, "window", "start", "end"
    )


def _count_covered_positions(ranges: Column) -> Column:
    """Count the positions in the union of ``ranges``, which must be sorted by start."""

    def merge_range(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        added = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct((acc["total"] + added).alias("total"), max_end.alias("reach"))

    return F.aggregate(
        ranges, F.expr("named_struct('total', 0L, 'reach', 0L)"), merge_range
    )["total"]
