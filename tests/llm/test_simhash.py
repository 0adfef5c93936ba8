import random

import pytest

from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
    write_tables,
)
from tradeloom.llm import queries
from tradeloom.llm.components import connected_components
from tradeloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tradeloom.llm.trie_join import hamming_links


def test_fingerprints_and_groups_match_brute_force(spark, medium_dir, tmp_path):
    long_text = generate_prose(1, 30_000)
    extra_texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper() + " and more",
        "a b c d e",
    ]
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text") + list(
        enumerate(extra_texts, -50)
    )
    expected = brute_force.expected_near_duplicates(docs)
    assert_same_rows(
        queries.near_duplicate_report(spark, write_tables(tmp_path, docs)), expected
    )
    assert len({component_id for _, _, component_id in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )


def random_walk_fingerprints(rng, n_walks, steps_per_walk, max_flips):
    """Generate fingerprints by random bit flips, so many pairs fall just inside or outside the Hamming threshold."""
    fingerprints = set()
    for _ in range(n_walks):
        walk = [rng.getrandbits(64)]
        for _ in range(steps_per_walk):
            walk.append(
                rng.choice(walk)
                ^ sum(
                    1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
                )
            )
        fingerprints.update(walk)
    return sorted(fingerprints)


@pytest.mark.parametrize(
    ("distance", "task_leaves"),
    [(4, 5_000), (4, 150), (0, 5_000), (1, 5_000), (7, 5_000)],
)
def test_trie_join_components_match_brute_force(spark, distance, task_leaves):
    rng = random.Random(distance)
    fingerprints = random_walk_fingerprints(
        rng, 150, 6, distance + 2
    ) + random_walk_fingerprints(rng, 1, 900, distance + 1)
    signed_df = create_df(
        spark,
        "fingerprint long",
        [(value - (value >> 63 << 64),) for value in fingerprints],
    )
    edges = [
        (left % 2**64, right % 2**64)
        for left, right in collect_rows(hamming_links(signed_df, distance, task_leaves))
    ]
    expected_edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= distance
    ]
    assert brute_force.components(fingerprints, edges) == brute_force.components(
        fingerprints, expected_edges
    )


def test_dense_cluster_is_connected_with_few_edges(spark):
    cluster_df = spark.range(1 << 15).selectExpr("shiftleft(id, 20) AS fingerprint")
    edges = collect_rows(hamming_links(cluster_df, 4))
    assert len(edges) < 5 << 15
    assert set(
        brute_force.components([n << 20 for n in range(1 << 15)], edges).values()
    ) == {0}


def test_connected_components_merges_chains_stars_and_small_groups_across_partitions(
    spark, as_if_large
):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(1_000, n) for n in range(500, 900)]
        + [(-1, -1)]
    )
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(120)
    ]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert (
        dict(
            collect_rows(
                connected_components(create_df(spark, "left long, right long", edges))
            )
        )
        == expected
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a = generate_prose(1)
    text_b = generate_prose(2)
    text_c = generate_prose(3)
    rows = [
        (5, text_a),
        (2, text_a.upper()),
        (2, text_a.upper()),
        (None, text_a),
        (None, text_b),
        (None, text_b),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (2, text_c), (8, None), (7, "")])
    )
    expected_groups = [
        (5, 2),
        (2, 2),
        (2, 2),
        (None, 2),
        (None, None),
        (None, None),
        (2, 2),
        (8, 7),
        (7, 7),
    ]
    assert_same_rows(
        near_duplicate_groups(docs_df).select("doc_id", "component_id"), expected_groups
    )
    expected_df = documents(
        spark, [(2, text_a.upper()), (None, text_b), (2, text_c), (7, "")]
    )
    assert_same_rows(
        drop_near_duplicates(docs_df), with_conflicting_columns(expected_df)
    )


def test_handles_empty_table(spark, tmp_path):
    report = queries.near_duplicate_report(spark, write_tables(tmp_path, []))
    assert (report.columns, report.count()) == (
        ["doc_id", "fingerprint", "component_id"],
        0,
    )
