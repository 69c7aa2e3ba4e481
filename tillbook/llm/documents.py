"""Join per-document results back to the corpus and draw size-limited training samples from it."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import sanitize_text
from tillbook.operators.joins import HotKeys, is_broadcastable, skew_aware_join
from tillbook.storage.scratch import materialize

# Side tables up to this size on disk are broadcast to avoid shuffling the corpus. Larger ones use a shuffle join.
SIDE_TABLE_SETTING = "spark.tillbook.llm.sideTableBytes"
SIDE_TABLE_BYTES = 8 * 2**20
# Maximum number of 64-bit words in the Bloom filter applied before a shuffle join, regardless of table size.
BLOOM_FILTER_WORDS = 2**20
# Maximum total size of the texts in a training sample.
SAMPLE_BYTES = 32 * 2**20

# Each key sets three bits of one word. Above this many keys per word, the false positive rate reaches about 50%.
_BITS_PER_KEY, _MOST_KEYS_PER_WORD = 3, 32


def get_side_table_bytes(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SIDE_TABLE_SETTING, str(SIDE_TABLE_BYTES)))


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, num_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``lookup_df`` and definite non-matches.

    If there are too many keys for a Bloom filter of ``num_words`` to be selective, all rows are possible matches.
    """
    if lookup_df.count() > _MOST_KEYS_PER_WORD * num_words:
        return df, df.filter(F.lit(False))
    word_index = F.pmod(
        F.shiftrightunsigned(F.xxhash64("key"), 32), F.lit(num_words)
    ).alias("word")
    bits = [
        F.expr(f"shiftleft(1L, int(shiftright(xxhash64(key), {6 * n}) & 63))")
        for n in range(_BITS_PER_KEY)
    ]
    bitmask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_filter_df = materialize(
        lookup_df.groupBy(word_index).agg(F.bit_or(bitmask).alias("marks"))
    )
    probed_df = df.select("*", word_index).join(
        F.broadcast(bloom_filter_df), "word", "left"
    )
    may_match = F.col("marks").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.filter(may_match).select(df.columns), probed_df.filter(
        ~may_match
    ).select(df.columns)


def join_to_documents(
    docs_df: DataFrame, lookup_df: DataFrame, how: str, join_key: Column | None = None
) -> DataFrame:
    """Wrap each document in a ``record`` struct and join it to ``lookup_df``, which has at most one row per ``key``.

    Text is expensive to shuffle, so a lookup table within the size limit is broadcast. Otherwise, only the possible
    matches from ``split_by_bloom_filter`` are shuffled. Hot keys are salted by source partition id, which also
    spreads out exact duplicate rows. Null keys never match.

    :param how: ``inner``, ``left`` or ``left_anti``.
    :param join_key: ``doc_id`` by default, or an expression that includes it. Its type must match the lookup ``key``.
    """
    join_key = (F.col("doc_id") if join_key is None else join_key).alias("key")
    records_df = docs_df.select(F.struct("*").alias("record"), join_key)
    materialized_df = materialize(lookup_df)
    if is_broadcastable(materialized_df, get_side_table_bytes(docs_df)):
        return records_df.join(F.broadcast(materialized_df), "key", how)
    candidates_df, unmatched_df = split_by_bloom_filter(records_df, materialized_df)
    # A join key can only be hot if its doc_id is, and hot ids can be detected without reading the text column.
    hot_id_keys_df = docs_df.filter(
        HotKeys(docs_df.select("doc_id"), ["doc_id"]).is_hot
    ).select(join_key)
    salted_df = candidates_df.withColumn("origin", F.spark_partition_id())
    joined_df = skew_aware_join(
        salted_df,
        materialized_df,
        "key",
        how,
        spread_by="origin",
        keys_like=hot_id_keys_df,
    ).drop("origin")
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``doc_id`` is not in ``rejected_df``, with their columns unchanged."""
    rejected_ids_df = rejected_df.select(
        F.col("doc_id").try_cast(docs_df.schema["doc_id"].dataType).alias("key")
    ).distinct()
    return join_to_documents(docs_df, rejected_ids_df, "left_anti").select("record.*")


def draw_balanced_sample(
    df: DataFrame, max_rows: int, seed: int, sample_bytes: int = SAMPLE_BYTES
) -> pa.Table:
    """Sample up to ``max_rows`` rows with a ``label`` and a ``text``, balanced across labels and in random order.

    The sample does not depend on partitioning, and duplicate rows count once. Rows with a null label or null or empty
    text are excluded. Texts are never truncated: any that exceeds the remaining ``sample_bytes`` budget is skipped.
    """
    valid_df = df.filter(F.col("label").isNotNull() & (F.col("text") != ""))
    hashed_df = valid_df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 1)
    )
    candidates_df = materialize(
        hashed_df.select(
            "label", "draw", F.octet_length("text").alias("bytes")
        ).distinct()
    )
    # Hash times label count is roughly proportional to a row's rank within its label, so sorting by it balances labels.
    with_counts_df = skew_aware_join(
        candidates_df,
        materialize(candidates_df.groupBy("label").count()),
        "label",
        spread_by="draw",
    )
    selected_hashes = []
    remaining_bytes = sample_bytes
    for row in (
        with_counts_df.orderBy(F.col("draw").cast("double") * F.col("count"), "draw")
        .limit(max_rows)
        .collect()
    ):
        if row["bytes"] <= remaining_bytes:
            selected_hashes.append(row["draw"])
            remaining_bytes -= row["bytes"]
    is_selected = (
        F.expr(f"draw IN ({', '.join(f'{row_hash}L' for row_hash in selected_hashes)})")
        if selected_hashes
        else F.lit(False)
    )
    sample = (
        hashed_df.filter(is_selected)
        .withColumn("text", sanitize_text("text"))
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    return sample.take(np.random.default_rng(seed).permutation(len(sample))).select(
        df.columns
    )
