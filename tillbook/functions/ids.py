"""Exact distinct counts of 64-bit ids, using one bitmap per block of 64 consecutive ids.

Ids are usually assigned sequentially, so grouping by block shuffles far fewer rows than grouping by id,
and it never shuffles more.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_block(column: str) -> Column:
    """Return the bitmap block number of an id, or null if the id is null."""
    return F.shiftright(column, 6)


def count_distinct_in_block(column: str) -> Column:
    """Count the distinct non-null ids in a group. The aggregation must be grouped by ``id_block``."""
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col(column).bitwiseAND(63).cast("int")
    )
    return F.coalesce(F.bit_count(F.bit_or(bit_mask)), F.lit(0))
