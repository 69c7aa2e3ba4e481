"""Tests for joining results back to documents: broadcast/shuffle parity, Bloom filter pruning and skew handling."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import NO_BROADCAST_CONF, documents, with_conflicting_columns
from tests.support import create_df, in_order, collect_rows, settings
from tillbook.llm.documents import (
    join_to_documents,
    split_by_bloom_filter,
    exclude_documents,
)

ROWS = [
    (1, "a"),
    (1, "a"),
    (1, "other"),
    (2, None),
    (3, ""),
    (4, "d"),
    (None, "no id"),
    (None, None),
]
LOOKUP_VALUES = {1: "one", 3: "three", 9: "no such document"}


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"])
def either_plan(spark, request):
    with settings(spark, request.param):
        yield


def test_left_and_inner_joins_return_expected_rows(spark, either_plan):
    docs = with_conflicting_columns(create_df(spark, "doc_id long, text string", ROWS))
    lookup_df = create_df(
        spark, "key long, verdict string", [*LOOKUP_VALUES.items(), (None, "no id")]
    )
    expected = [(doc_id, text, LOOKUP_VALUES.get(doc_id)) for doc_id, text in ROWS]
    for how, rows in {
        "left": expected,
        "inner": [row for row in expected if row[2]],
    }.items():
        joined = join_to_documents(docs, lookup_df, how).select(
            "record.doc_id", "record.text", "verdict"
        )
        assert in_order(collect_rows(joined)) == in_order(rows)


def test_exclude_handles_mismatched_id_types_and_preserves_column_order(
    spark, either_plan
):
    docs = with_conflicting_columns(
        create_df(spark, "doc_id int, text string", ROWS).select("text", "doc_id")
    )
    filtered = exclude_documents(
        docs, create_df(spark, "doc_id long", [(1,), (1,), (3,), (2**32 + 4,), (None,)])
    )
    assert filtered.columns == docs.columns
    assert in_order(collect_rows(filtered, "doc_id", "text")) == in_order(
        row for row in ROWS if row[0] not in (1, 3)
    )


def test_exclude_handles_empty_inputs(spark, either_plan):
    non_empty_df = documents(spark, ["a"])
    empty_df = documents(spark, [])
    assert collect_rows(exclude_documents(non_empty_df, empty_df)) == [(0, "a")]
    assert collect_rows(exclude_documents(empty_df, non_empty_df)) == []


@pytest.mark.parametrize(
    ("filter_words", "most_suspects"), [(2**20, 1_010), (200, 2_000), (1, 20_000)]
)
def test_bloom_filter_prunes_most_rows_without_false_negatives(
    spark, filter_words, most_suspects
):
    probe_df = spark.range(20_000).toDF("key")
    lookup_df = spark.range(0, 20_000, 20).toDF("key")
    candidates, non_matches = (
        [key for (key,) in collect_rows(df)]
        for df in split_by_bloom_filter(probe_df, lookup_df, filter_words)
    )
    assert sorted(candidates + non_matches) == list(range(20_000))
    assert all(key % 20 for key in non_matches) and len(candidates) <= most_suspects


def test_hot_key_is_spread_across_partitions(spark, nothing_broadcast):
    doc_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    docs = spark.range(30_000, numPartitions=48).select(
        doc_id.alias("doc_id"), F.lit("same").alias("text")
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        joined = join_to_documents(docs, spark.range(30_000).toDF("key"), "inner")
        partition_sizes = [
            size
            for _, size in collect_rows(joined.groupBy(F.spark_partition_id()).count())
        ]
    assert (
        sum(partition_sizes) == 30_000
        and len(partition_sizes) == 16
        and max(partition_sizes) < 30_000 / 6
    )
