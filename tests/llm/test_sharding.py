"""Test that the external shuffle preserves all rows, balances shards, and is reproducible and uniform."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import (
    create_df,
    in_order,
    collect_rows,
    get_sample_data_dir,
    settings,
)
from tillbook.llm import sharding
from tillbook.llm.queries import shard_manifest
from tillbook.llm.sharding import fisher_yates, shuffle_into_shards, write_shards


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_every_permutation_is_equally_likely():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(24_000))
    assert (
        len(counts) == 24 and 880 < min(counts.values()) and max(counts.values()) < 1120
    )


def test_preserves_edge_case_rows_and_all_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "x"),
        (None, None),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 500_000),
    ]
    docs = with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))
    shuffled_rows = collect_rows(
        shuffle_into_shards(docs.withColumn("slot", docs["text"]), 16)
    )
    assert in_order(row[:-2] for row in shuffled_rows) == in_order(collect_rows(docs))
    assert_balanced_and_contiguous([row[-2:] for row in shuffled_rows], 16)


def test_supports_duplicate_rows_with_nested_columns(spark):
    docs = create_df(
        spark, "doc_id long, text string", [(1, None), (1, None), (1, "null")]
    )
    nested_df = docs.withColumns(
        {"tags": F.create_map(F.lit("text"), "text"), "parts": F.array("doc_id")}
    )
    shuffled_df = shuffle_into_shards(nested_df, 2).select(
        "text", F.col("tags")["text"], F.col("parts")[0]
    )
    assert Counter(collect_rows(shuffled_df)) == {
        (None, None, 1): 2,
        ("null", "null", 1): 1,
    }


def test_order_depends_on_seed_but_not_on_partitioning(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_BUCKETS_PER_BLOCK", 7)
    docs = documents(spark, ["one text for all"] * 3000)

    def get_shuffled_ids(df, seed: int) -> list[int]:
        shuffled_rows = sorted(
            collect_rows(
                shuffle_into_shards(df, 7, seed=seed, bucket_bytes=3000),
                "shard",
                "slot",
                "doc_id",
            )
        )
        assert_balanced_and_contiguous([row[:2] for row in shuffled_rows], 7)
        return [doc_id for *_, doc_id in shuffled_rows]

    baseline = get_shuffled_ids(docs, 0)
    assert (
        baseline
        == get_shuffled_ids(docs.repartition(5), 0)
        != get_shuffled_ids(docs, 1)
    )
    assert (
        abs(np.corrcoef(baseline, range(3000))[0, 1]) < 0.06
        and 0.47 < np.mean(np.diff(baseline) > 0) < 0.53
    )


def test_heavily_duplicated_row_is_spread_across_all_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_COPIES_PER_RUN", 300)
    rows = (
        [(-1, "again")] * 1000
        + [(-2, None), (-2, None)]
        + [(n, "once") for n in range(1998)]
    )
    docs = create_df(spark, "doc_id long, text string", rows)
    shuffled_rows = collect_rows(shuffle_into_shards(docs, 10))
    assert in_order(row[:2] for row in shuffled_rows) == in_order(rows)
    assert_balanced_and_contiguous([row[2:] for row in shuffled_rows], 10)
    copies_per_shard = Counter(
        shard for doc_id, _, shard, _ in shuffled_rows if doc_id == -1
    )
    assert (
        len(copies_per_shard) == 10
        and 70 < min(copies_per_shard.values())
        and max(copies_per_shard.values()) < 130
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert in_order(
            collect_rows(shuffle_into_shards(docs.repartition(5), 10))
        ) == in_order(shuffled_rows)


def test_writes_sample_documents_in_slot_order(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.01")
    manifest = sorted(
        collect_rows(shard_manifest(spark, data_dir, output=str(tmp_path / "shards")))
    )
    texts = [
        (doc["doc_id"], doc["text"].encode())
        for doc in read_rows(data_dir, "documents")
    ]
    assert [row[:4] for row in manifest] == [
        (doc_id, len(text) + 1, crc32(text), "rows") for doc_id, text in texts
    ]
    assert_balanced_and_contiguous([row[4:6] for row in manifest], 16)
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(slots)))


def test_accepts_empty_input_and_rejects_zero_shards(spark, tmp_path):
    assert (
        collect_rows(write_shards(documents(spark, []), str(tmp_path / "shards"), 4))
        == []
    )
    with pytest.raises(ValueError, match="at least one"):
        shuffle_into_shards(documents(spark, []), 0)
