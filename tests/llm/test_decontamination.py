import pytest

from tests.helpers import assert_same_rows, create_df, collect_rows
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
from tradeloom.llm import corpus, decontamination, queries
from tradeloom.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def test_report_matches_brute_force_on_stored_tables(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = brute_force.expected_contamination(
        docs, read_table_rows(medium_dir, "benchmark", "item_id", "text")
    )
    assert_same_rows(queries.contamination_report(spark, medium_dir), expected)
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize(
    "is_large", [False, True], ids=["broadcast", "shuffled with a full filter"]
)
def test_report_matches_brute_force_on_edge_case_items(
    spark, tmp_path, monkeypatch, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(decontamination, "_MOST_FILTER_CELLS", 1)
        for module in (corpus, decontamination):
            monkeypatch.setattr(module, "BROADCAST_BYTES", -1)
    items = list(
        enumerate(
            text
            for text in random_concatenations(["a ", "B,"], 40, 20)
            if len(text) > 18
        )
    )
    items += [
        (100, "One"),
        (9, "two... words"),
        (9, "two words"),
        (None, "odd 𝔈 spaces"),
        (101, None),
        (102, "?!"),
    ]
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_concatenations(["a ", "A-", "b\n"], 300, 40, seed=2),
            ]
        )
    )
    docs += [(None, "one two"), (3, "one"), (3, "two words, two words")]
    report = queries.contamination_report(spark, write_tables(tmp_path, docs, items))
    assert_same_rows(report, brute_force.expected_contamination(docs, items))


def test_five_percent_contamination_threshold_is_inclusive(spark):
    item_text = generate_prose(1, 13)
    rows = [
        (1, f"{generate_prose(2, 247)} {item_text}"),
        (2, f"{item_text} {generate_prose(3, 248)}"),
        (3, item_text.rpartition(" ")[0]),
        (1, None),
    ]
    clean_df = drop_contaminated(
        with_conflicting_columns(documents(spark, rows)),
        create_df(spark, BENCHMARK_SCHEMA, [(1, item_text)]),
    )
    assert_same_rows(clean_df, with_conflicting_columns(documents(spark, rows[1:])))


def test_partial_containment_tolerates_one_changed_word_at_any_position(spark):
    words = [f"w{i}" for i in range(13)]
    docs = [
        (pos, " ".join(["intro", *words[:pos], "changed", *words[pos + 1 :]]))
        for pos in range(13)
    ]
    docs.append((13, " ".join(words).replace("w3", "x").replace("w9", "y")))
    report = find_contamination(
        documents(spark, docs),
        create_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(words))]),
        min_containment=0.7,
    )
    assert sorted(collect_rows(report.select("doc_id", "n_hit"))) == [
        *((pos, 13) for pos in range(13)),
        (13, 0),
    ]


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_tables(spark, tmp_path, docs, items):
    report = queries.contamination_report(spark, write_tables(tmp_path, docs, items))
    assert_same_rows(report, brute_force.expected_contamination(docs, items))
