"""Exact percentiles of large groups, without sorting or collecting a group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import join_null_safe
from tillbook.storage.scratch import materialize

# Buckets are 0.1% wide, so fewer than 70,000 cover the full range of an amount.
_BUCKETS_PER_LOG_UNIT = 1000


def reaches(row_count: Column, group_size: Column, percent: Column | int) -> Column:
    """Return whether ``row_count`` is at least ``percent`` percent of ``group_size``, using exact arithmetic."""
    return row_count * 100 >= group_size * percent


def with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the running count ``rows_so_far`` and the total ``group_rows`` to a histogram of ``count`` per group and value."""
    group_window = Window.partitionBy(*group_cols)
    return histogram.withColumns(
        {
            "rows_so_far": F.sum("count").over(group_window.orderBy(value_col)),
            "group_rows": F.sum("count").over(group_window),
        }
    )


def exact_percentiles(
    df: DataFrame, value_col: str, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return, per group and ``percent`` (1 to 100), the smallest value with at least that share of values at or below it.

    The first pass builds a histogram of narrow logarithmic buckets and finds the bucket containing each percentile.
    The second counts individual values in those buckets only. Nulls are ignored; ``group_rows`` counts non-null values.
    """
    value = F.col(value_col).cast("double")
    bucketed_df = df.filter(F.col(value_col).isNotNull()).select(
        *group_cols,
        value_col,
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT).alias(
            "band"
        )
    )
    running_count = F.col("rows_so_far")
    rows_below = F.col("rows_below")
    group_size = F.col("group_rows")
    percent = F.col("percent")
    target_buckets = materialize(
        with_cumulative_counts(
            bucketed_df.groupBy(*group_cols, "band").count(), group_cols, "band"
        )
        .withColumn("rows_below", running_count - F.col("count"))
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .filter(
            reaches(running_count, group_size, percent)
            & ~reaches(rows_below, group_size, percent)
        )
        .select(*group_cols, "band", "percent", "rows_below", "group_rows")
    )
    bucket_window = Window.partitionBy(*group_cols, "percent").orderBy(value_col)
    return (
        join_null_safe(bucketed_df, target_buckets, [*group_cols, "band"])
        .groupBy(*group_cols, "percent", "rows_below", "group_rows", value_col)
        .count()
        .withColumn("rows_so_far", rows_below + F.sum("count").over(bucket_window))
        .filter(reaches(running_count, group_size, percent))
        .groupBy(*group_cols, "percent", "group_rows")
        .agg(F.min(value_col).alias(value_col))
    )
