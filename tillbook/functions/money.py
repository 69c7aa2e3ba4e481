"""Exact decimal arithmetic for monetary amounts. Only ratios and estimates use doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(38, 4)


def total(amount: Column | str) -> Column:
    """Sum amounts without rounding, returning null if every amount is null."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to ``TOTAL_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum amounts without rounding, returning 0 if every amount is null."""
    return coalesce_zero(F.sum(amount))


def round_amount(amount: Column | str, scale: int = 2) -> Column:
    """Round an amount for presentation, with ties rounded away from zero (HALF_UP)."""
    return F.round(amount, scale).cast(DecimalType(38, scale))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if either is null or ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
