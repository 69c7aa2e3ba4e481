"""Column expressions for formatting names, parsing street addresses and normalizing contact details for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate first and last name with a space, returning null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def format_salutation(
    title: Column | str, last_name: Column | str, fallback: str = "Dear"
) -> Column:
    """Format as ``Mr. Stone``, or ``Dear Stone`` for a null title. A period is appended even if the title has one."""
    return F.concat(
        F.coalesce(F.concat(title, F.lit(".")), F.lit(fallback)), F.lit(" "), last_name
    )


def tidy_title(title: Column | str) -> Column:
    """Trim surrounding spaces, then strip trailing periods. Return null if the result is empty."""
    return F.nullif(F.rtrim(F.trim(title), F.lit(".")), F.lit(""))


def first_space(address_line: Column | str) -> Column:
    """Return the 1-based position of the first space (U+0020), or 0 if there is none."""
    return F.instr(address_line, " ")


def street_number(address_line: Column | str) -> Column:
    """Return the text before the first space, numeric or not, or null if there is no space."""
    space_pos = first_space(address_line)
    return F.when(space_pos > 0, F.left(address_line, space_pos - 1))


def street_name(address_line: Column | str) -> Column:
    """Return the text after the first space, or the whole line if there is no space."""
    return F.substr(address_line, first_space(address_line) + 1)


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase the text. Return null if the result is empty."""
    return F.lower(F.nullif(F.trim(text), F.lit("")))


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address. Return null for placeholders without an ``@``."""
    return F.when(F.contains(email, F.lit("@")), normalize_text(email))


def normalize_phone(phone: Column | str) -> Column:
    """Extract a phone number's ASCII digits. Return null for placeholders that are too short or repeat one digit."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    has_distinct_digits = F.replace(digits, F.left(digits, F.lit(1))) != ""
    return F.when((F.length(digits) >= MIN_PHONE_DIGITS) & has_distinct_digits, digits)
