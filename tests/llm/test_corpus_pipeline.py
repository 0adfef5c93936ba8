"""Tests for the corpus pipeline. The PII and corrupted texts in this module are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import create_df, collect_rows, collect_values
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tradeloom.sources.scratch import materialize

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    item_text = max(
        (
            text
            for _, text in read_table_rows(small_dir, "benchmark", "item_id", "text")
        ),
        key=len,
    )
    texts = {doc_id: generate_prose(doc_id) for doc_id in range(10, 70)}
    texts |= {
        1: generate_prose(1).replace(" ", "### "),
        2: "too short",
        90: texts[10],
        91: texts[11].lower(),
    }
    texts |= {
        3: f"{generate_prose(3)} {item_text}",
        4: f"{generate_prose(4)} Write to nobody@example.org today.",
    }
    docs = create_df(
        spark,
        CORPUS_SCHEMA,
        [
            (doc_id, text, "en", "ab"[doc_id % 2], len(text))
            for doc_id, text in texts.items()
        ],
    )

    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, small_dir), name)
        assert docs.dtypes == input_df.dtypes
        dropped_ids.append(
            set(collect_values(input_df, "doc_id"))
            - set(collect_values(docs, "doc_id"))
        )
    assert dropped_ids == [{1, 2}, {90, 91}, {3}, set()]
    changed = {
        doc_id: text
        for doc_id, text in collect_rows(docs.select("doc_id", "text"))
        if text != texts[doc_id]
    }
    assert changed == {4: f"{generate_prose(4)} Write to [EMAIL] today."}

    source_counts = Counter(
        collect_values(corpus_pipeline.STAGES[-1][1](spark, docs, small_dir), "source")
    )
    assert source_counts == {"a": 20, "b": 41}


def test_pipeline_removes_low_quality_text_duplicates_contamination_and_pii(
    spark, medium_dir
):
    mixed_df = corpus_pipeline.run(spark, medium_dir)
    docs = collect_rows(mixed_df.filter("copy_no = 0").select("doc_id", "text"))
    original_texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    retained_docs = [(doc_id, original_texts[doc_id]) for doc_id, _ in docs]
    assert len(dict(docs)) == len(docs) > 400 and max(
        collect_values(mixed_df, "copy_no")
    ) in (1, 2)
    assert not any(
        brute_force.expected_quality_counts(text)[-1] for _, text in retained_docs
    )
    assert all(
        doc_id == root
        for doc_id, _, root in brute_force.expected_near_duplicates(retained_docs)
    )
    items = read_table_rows(medium_dir, "benchmark", "item_id", "text")
    assert not any(
        row[-1] for row in brute_force.expected_contamination(retained_docs, items)
    )
    assert not any(
        sum(brute_force.span_counts_and_digest(text, brute_force.PII_PATTERNS)[:-1])
        for _, text in docs
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_table(spark, small_dir, name, stage):
    rows = [
        (i % 3 or None, text, None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(1)])
    ]
    docs = with_conflicting_columns(create_df(spark, CORPUS_SCHEMA, rows * 2))
    result_df = stage(spark, docs, small_dir)
    assert result_df.dtypes[: len(docs.columns)] == docs.dtypes
    assert collect_values(result_df, "text").count(generate_prose(1)) == (
        1 if "dedup" in name else 2
    )
    assert stage(spark, docs.limit(0), small_dir).count() == 0
