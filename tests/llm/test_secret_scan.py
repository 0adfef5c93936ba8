"""All credentials in this module are synthetic test data."""

import builtins
import random
import string

import numpy as np
import pytest
from pyspark.sql import functions

from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    random_concatenations,
    read_table_rows,
    with_conflicting_columns,
    write_tables,
)
from tradeloom.llm import queries
from tradeloom.llm.secret_scan import (
    fit_secret_model,
    generate_labelled_tokens,
    scan_secrets,
)


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_secret_model(
        generate_labelled_tokens(queries.load_documents(spark, small_dir))
    )


def test_pattern_matches_agree_with_reference_regexes(spark, small_dir, tmp_path):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "to\u212aen",
        "ſecret",
        '"',
        "'",
        " ",
        "=",
        ":",
        "\n",
        "𝔈",
    ]
    fragments += ["AKIA", "Q7" * 3, "token=", "0123456789abcdef", "abc", "."]
    texts = [*EDGE_CASE_TEXTS, *random_concatenations(fragments, 4_000, 12)]
    docs = read_table_rows(small_dir, "documents", "doc_id", "text") + list(
        enumerate(texts, 1_000)
    )
    report = queries.secret_report(spark, write_tables(tmp_path, docs))
    expected = [
        (doc_id, *brute_force.span_counts_and_digest(text, brute_force.SECRET_PATTERNS))
        for doc_id, text in docs
    ]
    assert_same_rows(report.drop("spans", "n_learned"), expected)
    assert all(sum(row[col_idx] for row in expected) > 0 for col_idx in (1, 2, 3))


def test_model_distinguishes_held_out_keys_from_real_identifiers(model):
    rng = random.Random(5)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        string.hexdigits,
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 44)))
        for _ in range(2_000)
    ]
    modules = [np, np.testing, pytest, random, builtins, functions]
    identifiers = sorted(
        {name for module in modules for name in dir(module) if len(name) >= 16}
    )
    assert len(identifiers) > 100
    assert np.mean(model.scores(keys) >= 12) > 0.97
    assert np.mean(model.scores(identifiers) >= 12) < 0.02


def test_model_adds_spans_but_skips_pattern_matches_and_ordinary_identifiers(
    spark, model
):
    key = "zQ3xV9kLm2Pq8RtY5wBn7JcH"
    digest = "0f" * 16
    text = f"é {key} getUserAccountBalance token = '{digest}' src/main/java/Example 2024-12-31-0000-1111"
    ((_, spans),) = collect_rows(scan_secrets(documents(spark, [(1, text)]), model))
    detections = [
        (span["kind"], text[span["start"] : span["end"]], span["learned"])
        for span in spans
    ]
    assert detections == [
        ("random", key, True),
        ("assign", f"token = '{digest}", False),
        ("hex", digest, False),
    ]


def test_long_corpus_words_are_not_flagged_as_secrets(spark, medium_dir):
    assert queries.secret_report(spark, medium_dir).filter("n_learned > 0").isEmpty()


def test_scores_follow_training_labels(spark):
    samples = [
        ("abab" * 5, True),
        ("cdcd" * 5, False),
        (None, True),
        ("abab", None),
        ("é", False),
    ]
    scores = fit_secret_model(
        create_df(spark, "token string, is_secret boolean", samples)
    ).scores(["ababab", "cdcdcd", ""])
    assert scores[0] > 0 > scores[1] and scores[2] == 0


def test_handles_nulls_duplicates_and_empty_table(spark, model, tmp_path):
    rows = [(None, "secret: 12345678"), (1, None), (1, None)]
    scanned_df = scan_secrets(with_conflicting_columns(documents(spark, rows)), model)
    assert_same_rows(
        scanned_df.selectExpr("doc_id", "size(spans)"), [(None, 1), (1, 0), (1, 0)]
    )
    assert queries.secret_report(spark, write_tables(tmp_path, [])).count() == 0
