"""Shared DataFrame helpers for the corpus operators. None of them runs Python on the executors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.joins import lookup_join
from tradeloom.sources.scratch import materialize
from tradeloom.sources.sizing import MIB

WORD = r"[^\x20\x09-\x0D]+"

# Join key that matches a scan result to its source row, even when ids are null or duplicated.
ROW_KEY = ["doc_id", "text_hash"]

# Broadcast materialized lookup tables up to this size to avoid shuffling the text. Larger ones use a shuffle join.
BROADCAST_BYTES = 8 * MIB

SAMPLE_PASSAGE_CHARS = 240


def row_key() -> list[Column]:
    """Return the expressions that compute ``ROW_KEY`` from a document table."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count() -> Column:
    """Count the words in a document, splitting on ASCII whitespace only."""
    return F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Catalyst may inline a named column into a lambda or a filter, re-evaluating it for every element or reference.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def join_on_row_key(
    docs: DataFrame, lookup: DataFrame, how: str, all_keys: DataFrame
) -> DataFrame:
    """Join documents to a materialized table that is unique on ``ROW_KEY``, nesting their columns in the struct ``row``.

    A small lookup table is broadcast. Otherwise the documents are shuffled, and hot keys are salted across tasks. Hot
    keys are detected from ``all_keys``, a narrow table with every document's key, to avoid reading the text.
    """
    # The join salts on the first non-key column. Use a constant, because ``row`` may contain unhashable types.
    keyed_docs = docs.select(
        *row_key(), F.lit(0).alias("salted_by"), F.struct("*").alias("row")
    )
    return lookup_join(
        keyed_docs,
        lookup,
        ROW_KEY,
        how,
        null_safe=True,
        broadcast_bytes=BROADCAST_BYTES,
        key_source=all_keys,
    ).drop("salted_by")


def drop_rejected_rows(
    docs: DataFrame, scan_results: DataFrame, is_rejected: Column
) -> DataFrame:
    """Drop documents matching ``is_rejected`` in ``scan_results``, which has every ``ROW_KEY``. All columns are kept."""
    rejected_keys = materialize(
        scan_results.filter(is_rejected).select(*ROW_KEY).distinct(), "rejected-keys"
    )
    return join_on_row_key(docs, rejected_keys, "left_anti", scan_results).select(
        "row.*"
    )


def sample_passages(docs: DataFrame, limit: int, seed: int) -> list[str]:
    """Sample up to ``limit`` distinct passages of at most ``SAMPLE_PASSAGE_CHARS`` characters for classifier training.

    Passages can come from anywhere in a document, and the sample is independent of partitioning.
    """
    num_buckets = max(1, docs.count() // limit)
    sampled = docs.filter(
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), F.lit(num_buckets))
        == 0
    )
    pattern = rf"(?s)(?<!\S)\S.{{0,{SAMPLE_PASSAGE_CHARS - 1}}}(?!\S)"
    passages = sampled.select(
        F.explode(F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0)).alias(
            "passage"
        )
    )
    selected = (
        passages.distinct()
        .orderBy(F.xxhash64(F.lit(seed), "passage"), "passage")
        .limit(limit)
    )
    return [row.passage for row in selected.collect()]
