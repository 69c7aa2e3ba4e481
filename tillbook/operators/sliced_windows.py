"""Exact ordered window functions for groups too large for a single task, including global windows.

Spark evaluates each window partition in a single task. This module range-partitions large groups into
similarly sized slices at sampled boundaries. Each slice becomes its own window partition, and a small table
with one row per slice supplies the carry-over from the group's other slices. Sampling only affects load
balancing: any choice of boundaries gives the same result.

Rows equal to a boundary get a separate slice. They all tie on the sort key and need no sorting, so they are
distributed across all tasks. This handles skew where a single value accounts for much of the table.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.joins import join_null_safe, sample_rows

_BOUNDARIES_PER_PARTITION = 16


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function in three phases: aggregate each slice, propagate across slices, compute each row's result."""

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def _is_boundary_slice() -> Column:
    return F.col("_slice").bitwiseAND(1) == 1


def _preceding_slices_window(slice_window: WindowSpec) -> WindowSpec:
    return slice_window.rowsBetween(Window.unboundedPreceding, -1)


def _running_aggregate(
    agg_fn: Callable, combine_fn: Callable[[Column, Column], Column], value: Column
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        agg_fn(value),
        lambda summary, slice_window: F.when(
            _is_boundary_slice(), agg_fn(summary).over(slice_window)
        ).otherwise(agg_fn(summary).over(_preceding_slices_window(slice_window))),
        lambda carry, row_window: F.when(_is_boundary_slice(), carry).otherwise(
            combine_fn(carry, agg_fn(value).over(row_window))
        ),
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum, including tied rows and ignoring nulls; null if all values so far are null."""
    return _running_aggregate(F.sum, lambda a, b: F.coalesce(a + b, a, b), value)


def running_min(value: Column) -> SlicedWindowFunction:
    """Return the cumulative minimum, including tied rows."""
    return _running_aggregate(F.min, F.least, value)


def rank() -> SlicedWindowFunction:
    """Return the rank: one plus the number of rows that sort strictly before the current row."""
    return SlicedWindowFunction(
        F.count("*"),
        lambda row_count, slice_window: F.sum(row_count).over(
            _preceding_slices_window(slice_window)
        ),
        lambda offset, row_window: F.coalesce(offset, F.lit(0))
        + F.rank().over(row_window),
    )


def _adjacent_row(
    edge_row_fn: Callable, offset_fn: Callable, columns: Sequence[str]
) -> SlicedWindowFunction:
    row = F.struct(*columns)
    return SlicedWindowFunction(
        edge_row_fn(row, "_position"),
        lambda summary, slice_window: offset_fn(summary).over(slice_window),
        lambda carry, row_window: F.coalesce(offset_fn(row).over(row_window), carry),
    )


def previous_row(*columns: str) -> SlicedWindowFunction:
    """Return the previous row's columns as a struct (lag); null for a group's first row. Sort keys must be unique."""
    return _adjacent_row(F.max_by, F.lag, columns)


def next_row(*columns: str) -> SlicedWindowFunction:
    """Return the next row's columns as a struct (lead); null for a group's last row. Sort keys must be unique."""
    return _adjacent_row(F.min_by, F.lead, columns)


class _SliceBoundaries:
    """Sampled range boundaries for large groups: about 16 per shuffle partition in total, regardless of data size."""

    def __init__(self, df: DataFrame, by: Sequence[str], order: Sequence[Column]):
        self._by = by
        self._position = F.struct(
            *[column.alias(f"key{i}") for i, column in enumerate(order)]
        )
        sampled = (
            sample_rows(
                df.select(*by, self._position.alias("_position")),
                _BOUNDARIES_PER_PARTITION,
            )
            .groupBy(*by)
            .agg(
                F.sort_array(F.collect_set("_position")).alias("_cuts"),
                F.count("*").alias("_hits"),
            )
            .filter(F.col("_hits") > 1)
            .select(*by, "_cuts", F.monotonically_increasing_id().alias("_group"))
        )
        # Collect to the driver so that later passes and retried tasks all see the same boundaries.
        collected = sampled.toArrow()
        self._table = df.sparkSession.createDataFrame(collected, sampled.schema)
        self._most_cuts = pc.max(pc.list_value_length(collected["_cuts"])).as_py() or 0

    def attach(self, df: DataFrame) -> DataFrame:
        """Add each row's ``_group`` id and boundaries (``_cuts``). Both are null for groups too small to split."""
        if self._by:
            return join_null_safe(df, F.broadcast(self._table), self._by, "left")
        return df.withColumns(
            {name: self._table.select(name).scalar() for name in ("_cuts", "_group")}
        )

    def locate(self, df_with_boundaries: DataFrame) -> DataFrame:
        """Add ``_slice`` by binary search: twice the number of boundaries below the row, plus one if on a boundary."""
        num_below = F.col("_below")
        sort_key = F.col("_position")
        df = df_with_boundaries.withColumns(
            {"_position": self._position, "_below": F.lit(0)}
        )
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate = num_below + 2**bit
            df = df.withColumn(
                "_below",
                F.when(F.get("_cuts", candidate - 1) < sort_key, candidate).otherwise(
                    num_below
                ),
            )
        is_on_boundary = F.get("_cuts", num_below).eqNullSafe(sort_key)
        # The slice id is used as a join key. The explode is an optimizer barrier that stops the key from being
        # inlined through the search steps, which would triple the expression size at each step.
        return df.withColumn(
            "_slice", F.explode(F.array(2 * num_below + is_on_boundary.cast("int")))
        ).drop("_below", "_cuts")


def with_sliced_windows(
    df: DataFrame,
    window_functions: Mapping[str, SlicedWindowFunction],
    *,
    by: Sequence[str] = (),
    order: Sequence[Column],
    row_id: str,
    same_rows: DataFrame | None = None,
) -> DataFrame:
    """Add ``window_functions`` as if over ``Window.partitionBy(*by).orderBy(*order)``, shuffling ``df`` once.

    The input is also scanned for the boundaries and slice summaries, so materialize it if it is expensive to compute.

    :param order: expressions without a sort direction, sorted ascending with nulls first; see ``desc_sort_keys``.
    :param row_id: a column that uniquely identifies tied rows.
    :param same_rows: a cheaper DataFrame with the same rows and the required columns, to scan instead of ``df``.
    """
    scan_df = df if same_rows is None else same_rows
    boundaries = _SliceBoundaries(scan_df, by, order)
    slice_window = Window.partitionBy("_group").orderBy("_slice")
    carry_df = (
        boundaries.locate(
            boundaries.attach(scan_df).filter(F.col("_group").isNotNull())
        )
        .groupBy("_group", "_slice")
        .agg(*[fn.summary.alias(f"_{name}") for name, fn in window_functions.items()])
        .withColumns(
            {
                f"_{name}": fn.carry(F.col(f"_{name}"), slice_window)
                for name, fn in window_functions.items()
            }
        )
    )
    partition_keys = [*by, "_slice", F.when(_is_boundary_slice(), F.col(row_id))]
    # Spark compares the first sort key fastest, so lead with a hash that already distinguishes the partitions.
    row_window = Window.partitionBy(
        F.xxhash64(*partition_keys), *partition_keys
    ).orderBy(*order)
    result_columns = [
        fn.finish(F.col(f"_{name}"), row_window).alias(name)
        for name, fn in window_functions.items()
    ]
    # Safe to broadcast: the carry-over table has at most three rows per boundary.
    sliced_df = boundaries.locate(boundaries.attach(df)).join(
        F.broadcast(carry_df), ["_group", "_slice"], "left"
    )
    return sliced_df.select(*df.columns, *result_columns)


def desc_sort_keys(value_col: str) -> list[Column]:
    """Return ``order`` expressions that sort a numeric column descending with nulls last.

    High-precision decimals are slow to compare, so sort on a double first and break ties with the exact value.
    """
    return [
        F.coalesce(-F.col(value_col).cast("double"), F.lit(math.inf)),
        -F.col(value_col),
    ]
