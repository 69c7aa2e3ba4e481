"""Column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses the built-in ``lower``, which is much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(2.0**53)


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if ``func`` reads it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
