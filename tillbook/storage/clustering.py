"""A hash-clustered Parquet layout for looking up a few keys without a full scan.

Rows are sorted by the hash bucket of one column and stored in small row groups. Readers filter on bucket ids, and
predicate pushdown skips every row group whose statistics or dictionary rule out those buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_COLUMN = "_bucket"
BUCKETS = 2**16
ROWS_PER_ROW_GROUP = 2**13

_PARQUET_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": ROWS_PER_ROW_GROUP,
    "parquet.page.row.count.limit": ROWS_PER_ROW_GROUP // 8,
}


def _compute_bucket_id(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(BUCKETS)).cast("int").alias(BUCKET_COLUMN)


def write_clustered(rows: DataFrame, column: str, path: str) -> None:
    """Write ``rows`` clustered by an added ``BUCKET_COLUMN``. Rebalancing splits skewed buckets across tasks."""
    bucketed_df = rows.select("*", _compute_bucket_id(column)).hint(
        "rebalance", BUCKET_COLUMN
    )
    bucketed_df.sortWithinPartitions(BUCKET_COLUMN, column).write.options(
        **_PARQUET_WRITE_OPTIONS
    ).parquet(path)


def build_bucket_filter(keys: DataFrame, column: str) -> Column:
    """Build a predicate selecting the buckets that may contain the values of ``column`` in ``keys``.

    ``column`` must have the same type in ``keys`` as in the clustered table. If the keys cover more than a quarter
    of the buckets, few row groups could be skipped, so the predicate matches all rows.
    """
    bucket_ids = (
        keys.select(_compute_bucket_id(column))
        .distinct()
        .toArrow()[BUCKET_COLUMN]
        .to_pylist()
    )
    if not bucket_ids or len(bucket_ids) > BUCKETS // 4:
        return F.lit(bool(bucket_ids))
    return F.expr(f"{BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids))})")
