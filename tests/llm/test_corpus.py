"""Tests for filtering documents when the join keys exceed the broadcast threshold. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, collect_values
from tests.llm.texts import documents, generate_prose
from tradeloom.llm import corpus, decontamination
from tradeloom.llm.quality import drop_low_quality
from tradeloom.llm.simhash import drop_near_duplicates


@pytest.fixture
def nothing_broadcast(as_if_large, monkeypatch):
    for module in (corpus, decontamination):
        monkeypatch.setattr(module, "BROADCAST_BYTES", -1)


def test_skewed_join_key_is_spread_across_partitions(spark, nothing_broadcast):
    ids_df = spark.range(0, 8_000, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, id, NULL) AS doc_id"
    )
    docs = ids_df.selectExpr(
        "doc_id", "concat_ws(' ', 'text', doc_id) AS text", "map(1, 2) AS salted_by"
    )
    filtered_df = corpus.drop_rejected_rows(
        docs, docs.select(*corpus.row_key()), F.expr("doc_id % 100 = 0")
    )
    partition_counts = collect_values(
        filtered_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert filtered_df.dtypes == docs.dtypes
    assert sum(partition_counts) == 8_000 - 80 and max(partition_counts) < 2_500


def test_filters_keep_expected_rows_with_shuffle_joins(spark, nothing_broadcast):
    clean = [(doc_id, generate_prose(doc_id)) for doc_id in range(8)]
    item_text = generate_prose("item", 60)
    duplicates = [(None, generate_prose("repeated"))] * 9
    short = [(None, "too short")] * 9
    contaminated = [(20, item_text)] * 9
    docs = documents(spark, clean + duplicates + short + contaminated)
    benchmark = create_df(spark, "item_id long, text string", [(1, item_text)])
    assert_same_rows(drop_low_quality(docs), clean + duplicates + contaminated)
    assert_same_rows(
        decontamination.drop_contaminated(docs, benchmark), clean + duplicates + short
    )
    assert_same_rows(
        drop_near_duplicates(docs), [*clean, duplicates[0], short[0], contaminated[0]]
    )
