"""Shuffle a corpus into a uniformly random order and write it as shards, using a two-pass external shuffle.

The first pass hash-partitions the records into buckets that fit in memory. The second shuffles and writes each bucket.
Concatenating the buckets gives a uniform permutation, which is split into shards of equal row counts.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillbook.llm.batches import configure_python_workers
from tillbook.llm.documents import get_side_table_bytes
from tillbook.operators.joins import is_broadcastable, get_shuffle_parallelism
from tillbook.storage.folders import Folder
from tillbook.storage.scratch import materialize

BUCKET_BYTES = 64 * 2**20

_LEAST_BUCKETS = 64
_RECORD_OVERHEAD_BYTES = 64
_BUCKETS_PER_BLOCK = 4096
_COPIES_PER_RUN = 2**16


def fisher_yates(size: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(size)``."""
    order = list(range(size))
    for i, j in enumerate(rng.integers(np.arange(size), size).tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def _shuffle_bucket(seed: int, records: pa.Table, bucket: pa.Table) -> pa.Table:
    # Sort by the ``draw`` hash first so that the result does not depend on input row order.
    sort_order = np.argsort(records["draw"].to_numpy())
    rng = np.random.default_rng([seed, bucket["bucket"][0].as_py()])
    shuffled = records["record"].take(sort_order[fisher_yates(len(sort_order), rng)])
    return pa.table(
        {
            "position": bucket["start"][0].as_py() + np.arange(len(sort_order)),
            "record": shuffled,
        }
    )


def _expand_duplicates(distinct_df: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, salting the ``draw`` hash of every copy after the first.

    Copies are generated in chunks distributed across tasks, so a row may have any number of them.
    """
    starts = F.explode(
        F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_RUN))
    )
    chunks_df = distinct_df.withColumn("first", starts).repartition(
        get_shuffle_parallelism(distinct_df.sparkSession), "draw", "first"
    )
    copy_index = F.explode(
        F.sequence("first", F.least(F.col("first") + _COPIES_PER_RUN, "copies") - 1)
    )
    salted_hash = F.when(F.col("copy") == 0, F.col("draw")).otherwise(
        F.xxhash64("draw", "copy")
    )
    return (
        chunks_df.withColumn("copy", copy_index)
        .withColumn("draw", salted_hash)
        .drop("copies", "first", "copy")
    )


def _salt_duplicates(
    hashed_df: DataFrame, hash_counts_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Give each duplicate row its own ``draw`` hash. Return the salted records and a DataFrame of just their hashes.

    Identical rows have the same hash, so they are counted, which combines them map-side, and then expanded and salted.
    If the set of duplicate hashes is small enough to broadcast, all other rows bypass that shuffle.
    """
    duplicate_hashes_df = materialize(
        hash_counts_df.filter(F.col("copies") > 1).select("draw")
    )
    if duplicate_hashes_df.isEmpty():
        return hashed_df, hash_counts_df.select("draw")

    def salt_rows(df: DataFrame) -> DataFrame:
        return _expand_duplicates(
            materialize(df.groupBy("record", "draw").agg(F.count("*").alias("copies")))
        )

    if not is_broadcastable(duplicate_hashes_df, get_side_table_bytes(hashed_df)):
        records = salt_rows(hashed_df)
        return records, records.select("draw")
    salted_df = salt_rows(
        hashed_df.join(F.broadcast(duplicate_hashes_df), "draw", "left_semi")
    )
    records = hashed_df.join(
        F.broadcast(duplicate_hashes_df), "draw", "left_anti"
    ).unionByName(salted_df)
    return records, hash_counts_df.filter(F.col("copies") == 1).select(
        "draw"
    ).unionByName(salted_df.select("draw"))


def _compute_bucket_offsets(bucketed_df: DataFrame) -> DataFrame:
    """Compute each bucket's starting row offset with a two-level prefix sum, so no single task sees all buckets."""
    block = F.floor(F.col("bucket") / _BUCKETS_PER_BLOCK).alias("block")
    bucket_counts_df = materialize(
        bucketed_df.groupBy("bucket").count().select("*", block)
    )

    def exclusive_prefix_sum(window) -> Column:
        return F.sum("count").over(window) - F.col("count")

    block_counts_df = bucket_counts_df.groupBy("block").agg(
        F.sum("count").alias("count")
    )
    block_starts_df = block_counts_df.select(
        "block", exclusive_prefix_sum(Window.orderBy("block")).alias("block_start")
    )
    start = F.col("block_start") + exclusive_prefix_sum(
        Window.partitionBy("block").orderBy("bucket")
    )
    return bucket_counts_df.join(block_starts_df, "block").select(
        "bucket", start.alias("start")
    )


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, *, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` and a ``slot`` within it, replacing any columns with those names.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The order depends only on the rows and the
    parameters. Rows with nulls, empty texts and duplicate rows are treated like any other. Bucketing hashes entire
    rows and salts duplicates, so any number of copies is distributed evenly. Empty input yields no shards.

    :param bucket_bytes: the mean bucket size, estimated from the ``text`` column. A task holds about three times that.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    docs = docs.drop("shard", "slot")
    records = docs.select(F.struct("*").alias("record"))
    hashed_df = records.withColumn(
        "draw", F.xxhash64(F.lit(seed), F.col("record").cast("string"))
    )
    size_aggs = F.count("*").alias("copies"), F.sum(
        F.octet_length("record.text")
    ).alias("bytes")
    hash_counts_df = materialize(hashed_df.groupBy("draw").agg(*size_aggs))
    num_rows, text_bytes = (
        total or 0
        for total in hash_counts_df.agg(F.sum("copies"), F.sum("bytes")).first()
    )
    num_buckets = max(
        _LEAST_BUCKETS,
        math.ceil((text_bytes + num_rows * _RECORD_OVERHEAD_BYTES) / bucket_bytes),
    )
    bucket = F.pmod("draw", F.lit(num_buckets)).cast("int")
    bucketed_df, hashes_df = (
        df.withColumn("bucket", bucket)
        for df in _salt_duplicates(hashed_df, hash_counts_df)
    )

    def group_by_bucket(df: DataFrame):
        return df.repartitionById(num_buckets, "bucket").groupBy("bucket")

    configure_python_workers()
    cogrouped = group_by_bucket(bucketed_df).cogroup(
        group_by_bucket(_compute_bucket_offsets(hashes_df))
    )
    schema = StructType().add("position", LongType()).add(bucketed_df.schema["record"])
    shuffled_df = cogrouped.applyInArrow(partial(_shuffle_bucket, seed), schema)
    shard = F.expr(f"position * {num_shards} div {max(num_rows, 1)}")
    shard_start = F.expr(f"(shard * {num_rows}L + {num_shards - 1}) div {num_shards}")
    sharded_df = shuffled_df.withColumn("shard", shard.cast("int")).withColumn(
        "slot", F.col("position") - shard_start
    )
    return sharded_df.select("record.*", "shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Publish the shuffled rows as Parquet under ``<path>/shard=<n>`` and return the written data.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    shuffled_df = shuffle_into_shards(
        docs, num_shards, seed=seed, bucket_bytes=bucket_bytes
    )
    writer = (
        shuffled_df.sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .option("compression", "zstd")
    )
    Folder(docs.sparkSession, path).publish(writer.parquet)
    return docs.sparkSession.read.schema(shuffled_df.schema).parquet(path)
