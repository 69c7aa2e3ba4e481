"""Parse the CSV order exports sent by branches. Each line is either loaded in full or rejected, never repaired."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.schemas import TABLES

# The CSV fields in order, with the regex each must match after trimming leading and trailing spaces.
FIELD_PATTERNS = {
    "order_id": "[0-9]{1,18}",
    "customer_id": "[0-9]{1,18}",
    "salesperson_id": "[0-9]{1,18}",
    "territory_id": "[0-9]{1,18}",
    "order_ts": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "total_due": r"-?[0-9]{1,15}(?:\.[0-9]{1,4})?",
}
REQUIRED_FIELDS = ("order_id",)
HEADER = ",".join(FIELD_PATTERNS)


def _build_padded_pattern(name: str) -> str:
    return f" *+(?:{FIELD_PATTERNS[name]}){'' if name in REQUIRED_FIELDS else '?'} *+"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _extract_field(name: str) -> Column:
    line_prefix = F.substring_index(
        "raw_line", ",", list(FIELD_PATTERNS).index(name) + 1
    )
    return F.trim(F.substring_index(line_prefix, ",", -1))


def _parse_field(name: str) -> Column:
    # Convert empty fields to null first: they are common, and failed casts are slow.
    return F.nullif(_extract_field(name), F.lit("")).try_cast(
        TABLES["sales_orders"].schema[name].dataType
    )


def _is_timestamp_valid_or_empty() -> Column:
    return _parse_field("order_ts").isNotNull() | (_extract_field("order_ts") == "")


def _is_valid_line() -> Column:
    """Validate the whole line with a single regex, so only rejected lines need field-by-field checks."""
    return (
        _matches_fully(
            F.col("raw_line"), ",".join(map(_build_padded_pattern, FIELD_PATTERNS))
        )
        & _is_timestamp_valid_or_empty()
    )


def parse_valid_orders(lines: DataFrame) -> DataFrame:
    """Parse each valid line into typed order columns, keeping its ``line_id``. Empty fields become null."""
    return lines.filter(_is_valid_line()).select(
        *[_parse_field(name).alias(name) for name in FIELD_PATTERNS], "line_id"
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with a ``reason``: ``field_count`` or the name of the first invalid field.

    Blank lines and headers are ignored.
    """
    line = F.col("raw_line")
    reason = F.when(F.size(F.split(line, ",")) != len(FIELD_PATTERNS), "field_count")
    for name in FIELD_PATTERNS:
        is_well_formed = _matches_fully(
            _extract_field(name), _build_padded_pattern(name)
        )
        reason = reason.when(
            ~(
                is_well_formed & _is_timestamp_valid_or_empty()
                if name == "order_ts"
                else is_well_formed
            ),
            name,
        )
    return lines.filter(
        (F.trim(line) != "") & (line != HEADER) & ~_is_valid_line()
    ).withColumn("reason", reason)
