import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm import brute_force
from tests.llm.texts import with_conflicting_columns, write_tables
from tradeloom.llm import queries
from tradeloom.llm.flow import STEPS_PER_EPOCH, route
from tradeloom.llm.mixing import cyclic_weights, plan_mix

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize("seed", range(20))
def test_route_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    pools = rng.sample(["a", "b", "c", "ab", "bc", "ac", "abc"], 3)
    sizes = {pool: STEPS_PER_EPOCH * rng.randint(1, 2) for pool in pools}
    quotas = {source: rng.randint(0, 25) for source in "abc"}

    def objective(supplies):
        costs = (
            word * STEPS_PER_EPOCH // sizes[pool]
            for pool, words in zip(pools, supplies)
            for word in range(words)
        )
        return -sum(supplies), sum(costs)

    def is_feasible(supplies):
        """Check Hall's condition: no subset of pools supplies more than the total quota of its adjacent sources."""
        subsets = (
            subset
            for count in (1, 2, 3)
            for subset in itertools.combinations(zip(pools, supplies), count)
        )
        return all(
            sum(n for _, n in s)
            <= sum(quotas[x] for x in set("".join(p for p, _ in s)))
            for s in subsets
        )

    flow = route(sizes, {pool: pool for pool in pools}, quotas, max_epochs=1)
    assert all(source in pool and words > 0 for (pool, source), words in flow.items())
    assert all(
        sum(flow.get((pool, source), 0) for pool in pools) <= quota
        for source, quota in quotas.items()
    )
    optimum = min(
        map(
            objective,
            filter(
                is_feasible,
                itertools.product(*(range(sizes[pool] + 1) for pool in pools)),
            ),
        )
    )
    assert (
        objective(
            [sum(flow.get((pool, source), 0) for source in pool) for pool in pools]
        )
        == optimum
    )


def test_targets_are_capped_redistributed_and_met_within_tolerance(
    spark, as_if_large, tmp_path
):
    rng = random.Random(4)
    source_names = ["hot", "B", "a", "é", "", None, "rare", "𝔈", "\uffff"]
    sources = rng.choices(source_names, [50, 9, 9, 6, 9, 9, 1, 3, 9], k=3_000)
    docs = [
        (n, "w " * rng.randint(0, 40), source) for n, source in enumerate(sources)
    ] + [(-1, None, "wordless")]
    report = queries.mix_report(
        spark, write_tables(tmp_path, docs, columns=SOURCE_DOCUMENTS_SCHEMA)
    ).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in docs:
        sizes[source] += len(brute_force.split_words(text))
    targets = brute_force.expected_mix_targets(sizes)
    expected = [
        (n, len(brute_force.split_words(text)), sizes[source], targets[source])
        for n, text, source in docs
    ]
    assert_same_rows([tuple(row[:4]) for row in report], expected)
    for row in report:
        sampled_sizes[row.source] += row.taken
        assert row.taken in [copies * row.size for copies in range(4)]
    assert targets["rare"] == sampled_sizes["rare"] == 3 * sizes["rare"]
    assert all(
        abs(sampled_sizes[source] - target) <= 21 for source, target in targets.items()
    )


def test_allocates_shared_documents_to_minimise_repetition(spark):
    memberships = (
        [["web"]] * 600
        + [["web", "math"]] * 300
        + [["math", "math"]] * 100
        + [[], None, ["unweighted"]]
    )
    docs = create_df(
        spark, "doc_id long, tags array<string>", list(enumerate(memberships))
    )
    weights = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("web", 1.0), ("math", 1.0), ("absent", 5.0), ("unweighted", None)],
    )
    mix = plan_mix(
        docs, weights, sources=F.col("tags"), size=F.lit(10), budget_share=1_200 / 1_003
    )
    sample_counts = Counter(
        collect_rows(mix.corpus(docs).selectExpr("array_join(tags, '+')", "drawn_for"))
    )
    assert sample_counts == {
        ("web", "web"): 600,
        ("web+math", "math"): 450,
        ("math+math", "math"): 150,
    }
    assert_same_rows(
        mix.quotas.select("source", "routed"),
        [("web", 6_000), ("math", 6_000), ("unweighted", 0)],
    )


def test_epoch_limit_applies_across_fully_overlapping_sources(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "array('a', 'b') AS tags")
    mix = plan_mix(
        docs,
        create_df(spark, WEIGHTS_SCHEMA, [("a", 1.0), ("b", 1.0)]),
        F.col("tags"),
        F.lit(1),
        budget_share=4,
    )
    assert set(collect_rows(mix.draw(docs).selectExpr("array_join(draws, '')"))) == {
        ("aab",)
    }


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark):
    docs = create_df(
        spark,
        SOURCE_DOCUMENTS_SCHEMA,
        [(n, "w " * (n % 7), "abc"[n % 3]) for n in range(500)],
    )

    def collect_sample(df, seed):
        return sorted(
            collect_rows(
                plan_mix(df, cyclic_weights(df), seed=seed)
                .corpus(df)
                .select("doc_id", "copy_no")
            )
        )

    assert (
        collect_sample(docs.repartition(5), 1)
        == collect_sample(docs, 1)
        != collect_sample(docs, 2)
    )


@pytest.mark.parametrize("budget_share", [0.5, 1.0, 2.3])
def test_meets_targets_with_mostly_duplicate_rows_or_null_ids(
    spark, as_if_large, budget_share
):
    rows = [(7, "w " * 10, ["a", "b"])] * 400 + [
        (None, f"{n} " * 10, ["c"]) for n in range(400)
    ]
    rows += [(n, "w " * 10, ["c"]) for n in range(100, 120)]
    docs = create_df(spark, "doc_id long, text string, tags array<string>", rows)
    weights = create_df(spark, WEIGHTS_SCHEMA, [("a", 1.0), ("b", 2.0), ("c", 4.0)])
    mix = plan_mix(docs, weights, F.col("tags"), budget_share=budget_share)
    sample_counts = Counter(
        collect_rows(mix.corpus(docs).select("drawn_for", "text", "copy_no"))
    )
    source_counts = Counter(source for source, _, _ in sample_counts.elements())
    for source, weight in collect_rows(weights):
        assert abs(10 * source_counts[source] - 8_200 * budget_share * weight / 7) <= 11
    assert max(copy_no for _, _, copy_no in sample_counts) < 3
    assert (
        Counter(
            collect_rows(
                mix.corpus(docs.repartition(5)).select("drawn_for", "text", "copy_no")
            )
        )
        == sample_counts
    )


def test_handles_edge_case_rows_and_empty_table(spark, tmp_path):
    non_empty_rows = [(None, "a b", None), (1, "c", None), (1, "c", None)]
    docs = with_conflicting_columns(
        create_df(spark, SOURCE_DOCUMENTS_SCHEMA, [*non_empty_rows, (2, None, None)])
    ).withColumn("copy_no", F.lit("own"))
    expected = with_conflicting_columns(
        create_df(spark, SOURCE_DOCUMENTS_SCHEMA, non_empty_rows)
    ).selectExpr("*", "0", "NULL")
    assert_same_rows(plan_mix(docs, cyclic_weights(docs)).corpus(docs), expected)
    assert (
        queries.mix_report(
            spark, write_tables(tmp_path, [], columns=SOURCE_DOCUMENTS_SCHEMA)
        ).count()
        == 0
    )
