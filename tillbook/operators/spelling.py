"""Fuzzy matching of strings at edit distance one, using equi-joins instead of an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import skew_aware_join
from tillbook.storage.scratch import materialize


def _filter_candidates_by_half(
    df: DataFrame, text_col: str, blocking_keys: Sequence[str]
) -> DataFrame:
    """Keep rows that could have a match: one edit leaves the first or last half of the shorter string unchanged."""
    half_hashes = [
        F.xxhash64(
            *blocking_keys,
            F.lit(substring_fn.__name__),
            substring_fn(text_col, F.floor(shorter_length / 2)),
        )
        for substring_fn in (F.left, F.right)
        for shorter_length in (F.length(text_col), F.length(text_col) - 1)
    ]
    exploded = df.withColumn(
        "_half", F.explode(F.array_distinct(F.array(*half_hashes)))
    )
    shared_hashes = materialize(
        exploded.groupBy("_half").count().filter(F.col("count") > 1)
    )
    return (
        skew_aware_join(
            exploded, shared_hashes, "_half", "left_semi", spread_by=text_col
        )
        .drop("_half")
        .distinct()
    )


def find_one_edit_pairs(
    df: DataFrame,
    text_col: str,
    blocking_keys: Sequence[str],
    id_columns: Sequence[str],
) -> DataFrame:
    """Find all pairs with equal ``blocking_keys`` whose strings differ by one inserted, deleted or replaced code point.

    Each string is expanded into itself and all its single-character deletions. Two strings are one edit apart if
    and only if deleting the same position makes them equal, or a deletion variant of one equals the other.

    :param df: must be unique and non-null on ``blocking_keys`` and ``text_col``. It is scanned more than once.
    :param id_columns: columns that identify a row. They are returned as the structs ``a`` and ``b``, with ``a < b``.
    """
    deleted_pos = F.col("gap")
    variant = F.concat(
        F.left(text_col, deleted_pos - 1), F.substr(text_col, deleted_pos + 1)
    )
    # Represent each variant by two independent 64-bit hashes, so shuffle size does not depend on the variant's length.
    fingerprint = [
        F.xxhash64(F.lit(seed), *blocking_keys, "variant").alias(f"hash{seed}")
        for seed in (1, 2)
    ]
    variants = (
        _filter_candidates_by_half(df, text_col, blocking_keys)
        .withColumn("gap", F.explode(F.sequence(F.lit(0), F.length(text_col))))
        .withColumn("variant", variant)
        .select(*fingerprint, deleted_pos, *id_columns)
    )
    id_a, id_b = (
        F.struct(*[F.col(f"{side}.{name}") for name in id_columns]) for side in "ab"
    )
    pos_a, pos_b = F.col("a.gap"), F.col("b.gap")
    return (
        variants.alias("a")
        .join(variants.alias("b"), ["hash1", "hash2"])
        .filter((id_a < id_b) & ((pos_a == pos_b) | (pos_a == 0) | (pos_b == 0)))
        .select(id_a.alias("a"), id_b.alias("b"))
        .distinct()
    )
