import random
import re

import pytest

from tests.helpers import assert_same_rows, create_df, get_physical_plan, collect_rows
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    random_concatenations,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
    write_tables,
)
from tradeloom.llm import queries
from tradeloom.llm.quality import (
    drop_low_quality,
    fit_label_model,
    quality_signals,
    score_quality,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def junk(seed):
    """Generate low-quality text by corrupting synthetic prose in one of two ways."""
    return (
        generate_prose(seed).replace(" ", " | ")
        if seed % 2
        else generate_prose(seed).replace(" ", "$$$ ")
    )


def test_quality_counts_match_brute_force(spark, small_dir, tmp_path):
    half_repeated = (
        f"{generate_prose(1, 25)} {generate_prose(2, 50)} {generate_prose(1, 25)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *random_concatenations(["a ", "b\t", "c\n", "\n", "<é>", "\r"], 500, 70),
        generate_prose(1, 49),
        generate_prose(1, 50),
    ]
    texts += [
        half_repeated,
        f"{half_repeated} {generate_prose(1, 25)}",
        generate_prose(3, 150_000),
    ]
    docs = read_table_rows(small_dir, "documents", "doc_id", "text") + list(
        enumerate(texts, 1_000)
    )
    report = queries.quality_report(spark, write_tables(tmp_path, docs))
    assert_same_rows(
        report.select(BASE_COLUMNS),
        [(doc_id, *brute_force.expected_quality_counts(text)) for doc_id, text in docs],
    )
    assert report.filter("base_failed AND kept").isEmpty()


def test_predictions_match_held_out_labels(spark, medium_dir):
    predictions = dict(
        collect_rows(
            queries.quality_report(spark, medium_dir)
            .filter("NOT base_failed")
            .select("doc_id", "kept")
        )
    )
    labelled = [
        (predictions[doc_id], actual)
        for doc_id, actual in read_table_rows(medium_dir, "labels", "doc_id", "quality")
        if doc_id in predictions
    ]
    for label in (0, 1):
        is_correct = [
            predicted == actual for predicted, actual in labelled if actual == label
        ]
        assert len(is_correct) > 20 and sum(is_correct) >= 0.98 * len(is_correct)


def test_label_model_recovers_accuracies_from_unlabelled_votes(spark):
    rng = random.Random(1)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.6]
    true_labels = rng.choices([1, -1], [0.7, 0.3], k=20_000)
    votes = [
        ([label * rng.choices([1, -1, 0], [p, 1 - p, 0.3])[0] for p in accuracies],)
        for label in true_labels
    ]
    model = fit_label_model(
        create_df(spark, "votes array<int>", votes),
        len(accuracies),
        least_accuracies=(0.5, 0.1),
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.03)


@pytest.mark.parametrize(
    ("n_clean", "n_junk"), [(200, 20), (200, 0), (20, 200), (0, 20)]
)
def test_drops_only_low_quality_documents_regardless_of_class_balance(
    spark, n_clean, n_junk
):
    docs = [(n, generate_prose(n)) for n in range(n_clean)] + [
        (-1 - n, junk(n)) for n in range(n_junk)
    ]
    assert (
        sorted(collect_rows(drop_low_quality(documents(spark, docs)))) == docs[:n_clean]
    )


def test_keeps_document_with_single_rule_violation(spark):
    docs = [(n, generate_prose(n) if n > 10 else junk(n)) for n in range(1, 100)] + [
        (0, generate_prose(0) + " unfinished")
    ]
    scored_df = score_quality(documents(spark, docs)).filter("doc_id = 0")
    assert collect_rows(scored_df.select("objections", "kept")) == [
        (["finished_lines"], True)
    ]


def test_corpus_wide_rule_violation_drops_no_documents(spark):
    assert (
        drop_low_quality(
            documents(
                spark, [(n, generate_prose(n) + " unfinished") for n in range(300)]
            )
        ).count()
        == 300
    )


@pytest.mark.xfail(
    strict=True, reason="rules that object together are counted as independent evidence"
)
def test_keeps_clean_documents_when_a_third_violate_correlated_rules(spark):
    clean_docs = [
        (n, generate_prose(n) if n % 3 else generate_prose(n).title() + " Unfinished")
        for n in range(300)
    ]
    scored_df = score_quality(
        documents(spark, clean_docs + [(-1 - n, junk(n)) for n in range(30)])
    )
    predictions = collect_rows(scored_df.select("doc_id", "objections", "kept"))
    assert (
        sum(len(violations) > 1 for doc_id, violations, _ in predictions if doc_id >= 0)
        == 100
    )
    assert sorted(doc_id for doc_id, _, is_kept in predictions if is_kept) == list(
        range(300)
    )


def test_handles_nulls_duplicates_and_empty_table(spark):
    valid_rows = [
        (None, generate_prose(1)),
        (1, generate_prose(2)),
        (1, generate_prose(2)),
    ]
    filtered_df = drop_low_quality(
        with_conflicting_columns(
            documents(spark, [*valid_rows, (1, "short"), (None, None)])
        )
    )
    assert_same_rows(
        filtered_df, with_conflicting_columns(documents(spark, valid_rows))
    )
    assert drop_low_quality(documents(spark, [])).count() == 0


def test_signals_plan_has_no_python_udf_or_shuffle_and_splits_text_once(
    spark, small_dir
):
    plan = get_physical_plan(
        quality_signals(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("split(") == 1
