"""All names, addresses and numbers in this module are synthetic test data."""

import itertools
import random
from dataclasses import replace

import numpy as np
import pytest

from tests.helpers import assert_same_rows, create_df
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    random_concatenations,
    read_table_rows,
    with_conflicting_columns,
    write_tables,
)
from tradeloom.llm import queries
from tradeloom.llm.crf import SkipChainCrf, TokenGraph
from tradeloom.llm.pii import fit_pii_model, match_patterns, redact_pii
from tradeloom.llm.pii_samples import generate_labelled_passages, inject_pii


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_pii_model(
        generate_labelled_passages(queries.load_documents(spark, small_dir))
    )


@pytest.fixture(scope="module")
def clean_texts(medium_dir):
    """Return high-quality documents held out from model training."""
    labels = read_table_rows(medium_dir, "labels", "doc_id", "quality")
    clean_ids = {doc_id for doc_id, quality in labels if quality and doc_id > 200}
    return [
        text
        for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text")
        if doc_id in clean_ids
    ]


def test_pattern_matches_agree_with_reference_regexes(spark, small_dir, tmp_path):
    fragments = [
        *"@@..-_+ ()é",
        "a",
        "b.c",
        "a@b.c",
        "1",
        "0255",
        "256",
        "1.2.",
        "+1",
        "555 ",
        "4111" + " 1111" * 3,
    ]
    texts = [*EDGE_CASE_TEXTS[:-2], *random_concatenations(fragments, 3_000, 14)]
    docs = read_table_rows(small_dir, "documents", "doc_id", "text") + list(
        enumerate(texts, 1_000)
    )
    report = queries.pii_report(spark, write_tables(tmp_path, docs))
    expected = [
        (doc_id, *brute_force.span_counts_and_digest(text, brute_force.PII_PATTERNS))
        for doc_id, text in docs
    ]
    assert_same_rows(report.drop("spans", "n_learned"), expected)
    assert all(sum(row[col_idx] for row in expected) > 0 for col_idx in (1, 2, 3, 4))


def test_long_character_runs_are_scanned_in_linear_time(model):
    texts = [
        "x" * 10**6,
        "7" * 10**6,
        "@" * 10**6,
        "+1" + " " * 10**6,
        "1" * 10**5 + ".2.3.4",
    ]
    assert not any(not span.learned for spans in model.find(texts) for span in spans)


def test_recall_and_precision_on_held_out_pii(model, clean_texts):
    rng = random.Random(99)
    samples = [inject_pii(rng.choice(clean_texts)[:400], rng) for _ in range(400)]

    def get_covered_positions(spans_per_text):
        return {
            (row, pos)
            for row, spans in enumerate(spans_per_text)
            for span in spans
            for pos in range(*span[1:3])
        }

    expected = get_covered_positions(
        spans + match_patterns(text) for text, spans in samples
    )
    predicted = get_covered_positions(model.find([text for text, _ in samples]))
    assert len(expected & predicted) > 0.85 * len(expected)
    assert len(expected & predicted) > 0.95 * len(predicted)


def test_model_has_no_false_positives_on_clean_documents(model, clean_texts):
    assert not any(span.learned for spans in model.find(clean_texts) for span in spans)


def test_skip_edges_propagate_cued_label_to_distant_mentions(model, clean_texts):
    filler = max(clean_texts, key=len)[:1_500].rpartition(" ")[0]
    uncued_text = f"{filler}. Okonkwo {filler.lower()} OKONKWO {filler.lower()}"

    def find_names(detector, text):
        return [
            text[span.start : span.end]
            for span in detector.find(["Mrs. Okonkwo", text])[1]
            if span.kind == "name"
        ]

    assert find_names(model, f"{uncued_text}, said Mrs. Okonkwo.") == [
        "Okonkwo",
        "OKONKWO",
        "Okonkwo",
    ]
    assert find_names(model, uncued_text) == []
    linear_chain_model = replace(
        model, field=replace(model.field, skip=np.zeros_like(model.field.skip))
    )
    assert (
        len(find_names(linear_chain_model, f"{uncued_text}, said Mrs. Okonkwo.")) <= 1
    )


def test_many_uncued_mentions_do_not_override_single_cue(model, clean_texts):
    fillers = [
        " ".join(text.lower().split()[3:30]).strip(".,")
        for text in clean_texts
        if len(text) > 500
    ][:21]
    text = f"Dear Okonkwo, {' Okonkwo '.join(fillers)}"
    assert [
        text[span.start : span.end] for span in model.find([text])[0] if span.learned
    ] == ["Okonkwo"] * 21


def detect_names(model, clean_texts, mentions):
    """Build a text with filler words after each mention and return the names detected in it."""
    fillers = [
        " ".join(text.lower().split()[3:30]).strip(".,")
        for text in clean_texts
        if len(text) > 500
    ]
    text = " ".join(
        f"{mention} {filler}"
        for mention, filler in zip(mentions, itertools.cycle(fillers))
    )
    return [
        text[span.start : span.end]
        for span in model.find(["Mrs. Okonkwo", text])[1]
        if span.kind == "name"
    ]


def test_single_cue_propagates_to_hundreds_of_mentions_in_both_directions(
    model, clean_texts
):
    uncued_mentions = ["Okonkwo"] * 400
    assert (
        detect_names(
            model, clean_texts, [*uncued_mentions, "Mrs. Okonkwo", *uncued_mentions]
        )
        == ["Okonkwo"] * 801
    )
    assert detect_names(model, clean_texts, uncued_mentions) == []


@pytest.mark.parametrize("repeat", ["asked Okonkwo. But Okonkwo", "Okonkwo, Okonkwo"])
def test_nearby_repeated_mention_does_not_block_cue_propagation(
    model, clean_texts, repeat
):
    names = detect_names(model, clean_texts, ["Mrs. Okonkwo", repeat, *["Okonkwo"] * 5])
    assert " ".join(names).count("Okonkwo") == 8


@pytest.mark.parametrize(
    ("name", "variant"),
    [
        ("Wu", "Wu"),
        ("Okonkwo", "okonkwo"),
        ("Okonkwo", "Okonkwos"),
        ("Varkas", "Varkases"),
    ],
)
def test_cue_propagates_to_short_lowercase_and_inflected_mentions(
    model, clean_texts, name, variant
):
    assert detect_names(
        model, clean_texts, [f"Dr. {name}", variant, name, variant]
    ) == [name, variant, name, variant]
    assert detect_names(model, clean_texts, [variant, name, variant]) == []


@pytest.mark.parametrize(
    ("opens", "reward", "error"),
    [([0, 3], 0, 1e-5), ([0], 0.5, 0.02)],
    ids=["chains", "loop"],
)
def test_message_passing_marginals_match_exact_enumeration(opens, reward, error):
    rng = np.random.default_rng(3)
    weights = rng.normal(size=(6, 3))
    chain = rng.normal(size=(3, 3))
    skip = np.diag([0, reward, reward])
    exact = np.zeros((3, 6))
    for labels in itertools.product(range(3), repeat=6):
        chain_score = sum(
            chain[labels[pos - 1], labels[pos]] for pos in range(6) if pos not in opens
        )
        exact[labels, range(6)] += np.exp(
            weights[range(6), labels].sum() + chain_score + skip[labels[1], labels[5]]
        )
    graph = TokenGraph(
        np.arange(6)[None], np.array(opens), np.array([1]), np.array([5])
    )
    assert SkipChainCrf(weights, chain, skip).marginals(graph) == pytest.approx(
        exact / exact.sum(axis=0), abs=error
    )


def test_redaction_changes_only_rows_with_pii(spark, model):
    schema = "doc_id long, text string, n_chars long"
    text = "é a.b@example.com of 10.0.0.1 in +4 111 111 111 1117 the"
    unchanged = [(1, None, None), (1, None, None), (None, "", 5), (3, "the end", None)]
    redacted_df = redact_pii(
        with_conflicting_columns(
            create_df(spark, schema, [*unchanged, (2, text, None)])
        ),
        model,
    )
    expected_df = create_df(
        spark, schema, [*unchanged, (2, "é [EMAIL] of [IP] in [PHONE] the", 32)]
    )
    assert_same_rows(redacted_df, with_conflicting_columns(expected_df))
    assert redacted_df.dtypes == with_conflicting_columns(expected_df).dtypes


def test_handles_empty_table(spark, tmp_path):
    assert queries.pii_report(spark, write_tables(tmp_path, [])).count() == 0
