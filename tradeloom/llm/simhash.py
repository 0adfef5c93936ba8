"""Near-duplicate detection using SimHash fingerprints, a trie self-join and connected components."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tradeloom.llm.components import connected_components
from tradeloom.llm.corpus import BROADCAST_BYTES, ROW_KEY, join_on_row_key, row_key
from tradeloom.llm.tasks import map_texts
from tradeloom.llm.trie_join import hamming_links
from tradeloom.llm.words import LOWER_CASE, Words, ragged_range
from tradeloom.operators.joins import lookup_join
from tradeloom.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``ROW_KEY`` and 64-bit SimHash ``fingerprint`` of each document.

    Shingles are sequences of ``shingle_words`` words with A-Z lowercased, and are not deduplicated. A bit is set if it
    is set in more than half of their XXH64 hashes, so a tie gives 0. A shorter text forms a single shingle, and a text
    with no words has fingerprint zero.
    """
    return map_texts(
        docs,
        row_key(),
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint long",
    )


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    words = Words.of(texts, LOWER_CASE)
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx = np.repeat(np.arange(len(texts)), n_shingles)
    positions = ragged_range(0, n_shingles)
    shingles = words.phrases(text_idx, positions, positions + shingle_words)
    hashes = np.array(
        [xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], "<u8"
    )
    # A per-text histogram of byte values takes an eighth of the work of counting individual bits.
    bit_counts = [
        np.bincount(text_idx * 256 + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return [
        np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1)
        .view("<i8")
        .ravel()
    ]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicates, returning each row's ``ROW_KEY``, ``fingerprint``, ``component_id`` and ``is_first``.

    Groups are the connected components of the graph linking fingerprints within Hamming distance ``max_distance``.
    Texts with no words have fingerprint zero and are linked like any other. ``component_id`` is the group's smallest
    id, and is null only if all its ids are null. ``is_first`` flags the row with that id; ties between different texts
    are broken by the smallest text hash.
    """
    return group_fingerprints(
        materialize(fingerprint_documents(docs, shingle_words), "fingerprints"),
        max_distance,
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Compute :func:`near_duplicate_groups` from materialized :func:`fingerprint_documents` output. No text is read."""
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW_KEY)
    # Deduplicate fingerprints before the join. Partial aggregation removes most duplicates before the shuffle.
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
    )
    distinct = materialize(distinct, "distinct-fingerprints")
    edges = materialize(hamming_links(distinct, max_distance), "fingerprint-links")
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")

    join = partial(lookup_join, broadcast_bytes=BROADCAST_BYTES)
    dups = join(distinct, roots, ["fingerprint"]).filter(
        "root IS NOT NULL OR n_rows > 1"
    )
    dups = materialize(
        dups.withColumn("root", F.coalesce("root", "fingerprint")),
        "shared-fingerprints",
    )
    first_keys = materialize(
        dups.groupBy("root").agg(F.min("first").alias("first")), "group-firsts"
    )
    members = materialize(
        join(dups.select("fingerprint", "root"), first_keys, ["root"]).drop("root"),
        "group-members",
    )
    first_key = F.coalesce("first", sort_key)
    return join(fingerprints, members, ["fingerprint"]).select(
        *ROW_KEY,
        "fingerprint",
        first_key["doc_id"].alias("component_id"),
        (first_key == sort_key).alias("is_first")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first row of each group from :func:`near_duplicate_groups`, preserving all columns.

    If several rows share that id and text, keep the one whose JSON representation sorts first.
    """
    fingerprints = materialize(
        fingerprint_documents(docs, shingle_words), "fingerprints"
    )
    key_counts = (
        group_fingerprints(fingerprints, max_distance)
        .groupBy(*ROW_KEY, "is_first")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT is_first OR count > 1"), "surplus-copies"
    )
    unique_docs = join_on_row_key(
        docs, duplicate_keys.select(*ROW_KEY), "left_anti", fingerprints
    ).select("row.*")
    tied_keys = duplicate_keys.filter("is_first").select(*ROW_KEY)
    if tied_keys.isEmpty():
        return unique_docs
    tied_rows = join_on_row_key(
        docs, materialize(tied_keys, "repeated-keys"), "left_semi", fingerprints
    )
    deduplicated = tied_rows.groupBy(*ROW_KEY).agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
