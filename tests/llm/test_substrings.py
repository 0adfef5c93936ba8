import random

import numpy as np
import pytest

from tests.helpers import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    random_concatenations,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tradeloom.llm import queries
from tradeloom.llm.parcels import PackedRecordFormat
from tradeloom.llm.substrings import remove_repeated_passages


def test_repeated_passage_report_matches_brute_force(spark, medium_dir):
    rows = brute_force.expected_passage_dedup(
        read_table_rows(medium_dir, "documents", "doc_id", "text")
    )
    expected = [
        (*counts, brute_force.sha256(deduped_text)) for *counts, deduped_text in rows
    ]
    assert_same_rows(queries.repeated_passage_report(spark, medium_dir), expected)


@pytest.mark.parametrize("shard_bytes", [600, 1 << 19])
@pytest.mark.parametrize("ids", ["unique", "repeated and null"])
def test_deduplication_of_overlapping_passages_matches_brute_force(
    spark, shard_bytes, ids
):
    rng = random.Random(3)
    phrases = [f"{generate_prose(seed, rng.randint(1, 9))} " for seed in range(12)] + [
        "a ",
        "a\n",
        "A ",
        "ab ",
        "é\t",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_concatenations(phrases, 300, 12),
        *[generate_prose(0, 700)] * 2,
    ]
    candidate_ids = (
        range(-(2**62), 2**62 - 1) if ids == "unique" else [None, *range(99)]
    )
    docs = [(rng.choice(candidate_ids), text) for text in texts]
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, docs)), 7, shard_bytes
    )
    assert_same_rows(
        deduped_df.drop("removed"), brute_force.expected_passage_dedup(docs, 7)
    )


def test_removes_only_cross_document_repeats_of_at_least_thirteen_words(spark):
    passage = generate_prose(1, 40).split()
    later_doc_words = ["new", *passage, "gap", *passage[5:18], "gap", *passage[20:32]]
    docs_df = documents(
        spark, [(2, " ".join(later_doc_words)), (1, " ".join(passage * 2))]
    )
    removed_spans = dict(
        collect_rows(remove_repeated_passages(docs_df).select("doc_id", "removed"))
    )
    assert removed_spans == {
        1: [],
        2: [{"start": 1, "end": 41}, {"start": 42, "end": 55}],
    }


def test_removes_long_duplicate_spanning_multiple_shards(spark):
    text = generate_prose(4, 60_000)
    deduped_df = remove_repeated_passages(
        documents(spark, [(1, text), (2, f"start {text} end")]), shard_bytes=50_000
    )
    assert collect_rows(
        deduped_df.filter("doc_id = 2").select("n_removed", "text")
    ) == [(60_000, "start end")]


def test_bucket_split_across_arrow_batches_matches_brute_force(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    docs = [
        (i * 37 % 101, f"{generate_prose(i, 5)} {generate_prose(0, 15)}")
        for i in range(101)
    ]
    deduped_df = remove_repeated_passages(documents(spark, docs), shard_bytes=2)
    assert_same_rows(
        deduped_df.drop("removed"), brute_force.expected_passage_dedup(docs)
    )


def test_packed_records_round_trip():
    ranges = ((-(2**63), 2**63 - 1), (0, 0), (-300, 70_000), (5, 6))
    rng = np.random.default_rng(1)
    records = np.stack(
        [rng.integers(low, high, 500, endpoint=True) for low, high in ranges]
    )
    buckets, payloads = PackedRecordFormat(ranges).pack(records, np.arange(500) % 3)
    assert (
        buckets.tolist() == [0, 1, 2]
        and sum(map(len, payloads.to_pylist())) == 500 * 12
    )
    assert np.array_equal(
        PackedRecordFormat(ranges).unpack(payloads[1:]),
        np.hstack([records[:, 1::3], records[:, 2::3]]),
    )


def test_handles_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
