"""Skew-aware joins for data where one key, such as a guest-checkout account, holds a large share of the rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.ranges import RESOLUTION, coalesce_ranges

# Tables up to this size, such as the territories, are broadcast even if the session disables automatic broadcast joins.
TINY_TABLE_SETTING = "spark.tillbook.tinyTableBytes"
TINY_TABLE_BYTES = 64 * 1024

# Sample 100 rows per shuffle partition. A key with at least half a partition's rows is hot
# and is split into salt buckets of about a quarter of a partition each.
_SAMPLE_PER_PARTITION = 100
_HOT_HITS = 50
_HITS_PER_PART = 25

# A task that groups and sorts this many narrow rows needs a few hundred MB.
ROWS_PER_TASK = 500_000


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame, broadcast_bytes: int | None = None) -> bool:
    """Return whether the estimated size is within ``broadcast_bytes``, by default the session's broadcast threshold."""
    spark = df.sparkSession
    if broadcast_bytes is None:
        tiny_table_bytes = int(
            spark.conf.get(TINY_TABLE_SETTING, str(TINY_TABLE_BYTES))
        )
        broadcast_bytes = max(
            spark._jconf.autoBroadcastJoinThreshold(), tiny_table_bytes
        )
    return estimated_bytes(df) <= broadcast_bytes


@dataclass(frozen=True)
class _Rows:
    """Cache key for a DataFrame, compared by application id, semantic plan hash and estimated size."""

    identity: tuple[str, int, int]
    df: DataFrame = field(compare=False)

    @classmethod
    def of(cls, df: DataFrame) -> "_Rows":
        return cls(
            (
                df.sparkSession.sparkContext.applicationId,
                df.semanticHash(),
                estimated_bytes(df),
            ),
            df,
        )


@lru_cache(maxsize=64)
def _row_count(rows: _Rows) -> int:
    return rows.df.count()


def partition_by_key(df: DataFrame, key: str, sizing_df: DataFrame) -> DataFrame:
    """Repartition by ``key``, which must not be skewed, into partitions of at most about ``ROWS_PER_TASK`` rows.

    Spark never exceeds the session's shuffle partition count, and coalesces partitions by compressed size. Narrow rows
    compress so well that a task can receive millions of them, more than it can group and sort in memory.

    :param sizing_df: a DataFrame with at least as many rows as ``df`` that is cheaper to estimate and count.
    """
    if (
        is_broadcastable(sizing_df)
        or (row_count := _row_count(_Rows.of(sizing_df))) <= ROWS_PER_TASK
    ):
        return df.repartition(key)
    return df.repartition(
        max(
            math.ceil(row_count / ROWS_PER_TASK),
            get_shuffle_parallelism(df.sparkSession),
        ),
        key,
    )


def sample_rows(df: DataFrame, rows_per_partition: int) -> DataFrame:
    """Return a sample sized by shuffle parallelism, not by input size. It affects partitioning only, never results."""
    sample_size = rows_per_partition * get_shuffle_parallelism(df.sparkSession)
    return df.sample(min(1.0, sample_size / max(_row_count(_Rows.of(df)), 1)), seed=0)


@lru_cache(maxsize=64)
def _estimate_hot_key_splits(
    rows: _Rows, key_hash: str, partitions: int
) -> dict[int, int]:
    """Map each hot key's hash to its salt bucket count, most frequent first. Cached per table, key and partition count."""
    key_counts = (
        sample_rows(rows.df, _SAMPLE_PER_PARTITION).groupBy(F.expr(key_hash)).count()
    )
    hot_key_counts = sorted(
        key_counts.filter(F.col("count") >= _HOT_HITS).collect(),
        key=lambda row: -row["count"],
    )
    return {
        key: min(math.ceil(count / _HITS_PER_PART), 4 * partitions)
        for key, count in hot_key_counts
    }


class HotKeys:
    """The skewed keys of ``df`` that would overload a shuffle partition. Null counts as a key.

    There are at most about two hot keys per shuffle partition, regardless of the size of ``df``.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
        self._parts = _estimate_hot_key_splits(
            _Rows.of(df), self._hash, get_shuffle_parallelism(df.sparkSession)
        )

    def __bool__(self) -> bool:
        return bool(self._parts)

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is hot; never null."""
        return (
            F.expr(f"{self._hash} IN ({', '.join(f'{key}L' for key in self._parts)})")
            if self
            else F.lit(False)
        )

    @property
    def parts(self) -> Column:
        """The number of salt buckets for a row's key: 1 unless the key is hot."""
        entries = ", ".join(
            f"{key}L, {num_buckets}" for key, num_buckets in self._parts.items()
        )
        return (
            F.when(self.is_hot, F.expr(f"map({entries})[{self._hash}]")).otherwise(1)
            if self
            else F.lit(1)
        )


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | None = None,
    keys_like: DataFrame | None = None,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join a large ``rows`` DataFrame to ``lookup_df``, which has one or a few rows per key, while avoiding skew.

    The lookup table is broadcast if it is small enough. Otherwise each hot key is salted across several partitions,
    and only the lookup rows for hot keys are replicated. Null keys never match, so if the join type keeps
    their rows, they are spread across all partitions.

    :param how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    :param spread_by: a column that varies within a key; all columns by default. The salt is its hash,
        so partitioning stays deterministic when a task is retried.
    :param keys_like: a cheaper DataFrame with a similar key distribution, to sample for hot keys instead of ``rows``.
    :param broadcast_bytes: overrides the session's broadcast threshold.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup cannot keep unmatched table rows, as a {how} join would"
        )
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup_df, broadcast_bytes):
        return rows.join(F.broadcast(lookup_df), keys, how)
    sample_source = rows if keys_like is None else keys_like
    hot_keys = (
        None
        if sample_source.isStreaming or is_broadcastable(sample_source)
        else HotKeys(sample_source, keys)
    )
    may_have_unsampled_nulls = how in ("left", "left_anti") and (
        sample_source is not rows or rows.isStreaming
    )
    if not hot_keys and not may_have_unsampled_nulls:
        return rows.join(lookup_df, keys, how)
    # Hot keys are identified by hash, and equal numbers of different types hash differently.
    if hot_keys and any(
        rows.schema[key].dataType != lookup_df.schema[key].dataType for key in keys
    ):
        raise ValueError(f"both sides of a lookup need the same types for {keys}")
    num_buckets = hot_keys.parts if hot_keys else F.lit(1)
    salt_hash = F.hash(*([spread_by] if spread_by else rows.columns))
    has_null_key = reduce(or_, [F.col(key).isNull() for key in keys])
    salted_df = rows.withColumn(
        "_salt",
        F.when(has_null_key, salt_hash).otherwise(F.pmod(salt_hash, num_buckets)),
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join in which null keys match each other, as in ``groupBy``. Keeps the left key columns."""
    right_keys = {key: f"_right_{key}" for key in on}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate for rows that could match a ``key`` in ``df``: null, or in one of a few ranges covering its keys.

    Ids increase over time and changes mostly affect recent rows, so Parquet predicate pushdown can skip most of a table.
    An old id gets its own range, so it does not pull in every later row. The ranges are computed from about
    ``RESOLUTION`` summary rows, regardless of the number of keys. Non-integer keys use a single range.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    ranges = [] if min_key is None else [(min_key, max_key)]
    if isinstance(min_key, int) and max_key - min_key > RESOLUTION:
        bucket = F.shiftright(key, ((max_key - min_key) // RESOLUTION).bit_length())
        bucket_bounds = (
            df.filter(F.col(key).isNotNull())
            .groupBy(bucket)
            .agg(F.min(key), F.max(key))
        )
        ranges = coalesce_ranges(
            (low, high) for _, low, high in bucket_bounds.collect()
        )
    return reduce(
        or_, [F.col(key).between(*bounds) for bounds in ranges], F.col(key).isNull()
    )


def semi_join_null_safe(
    rows: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key occurs in ``other_df``. Null keys match; neither side may have hot keys."""
    keys = other_df.select(*on)
    candidates_df = (
        rows if is_broadcastable(rows) else rows.filter(key_range_filter(keys, on[0]))
    )
    return join_null_safe(candidates_df, keys, on, "left_semi")


def without_keys(rows: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti-join counterpart of ``semi_join_null_safe``. Rows outside the key ranges bypass the join and its shuffle."""
    keys = other_df.select(*on)
    if is_broadcastable(keys):
        return join_null_safe(rows, F.broadcast(keys), on, "left_anti")
    in_key_range = key_range_filter(keys, on[0])
    return join_null_safe(rows.filter(in_key_range), keys, on, "left_anti").unionByName(
        rows.filter(~in_key_range)
    )
