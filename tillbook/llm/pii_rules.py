"""Rule-based PII detection: regex patterns for standard formats, and format-independent validation checks."""

import ipaddress
import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# Standard formats. The optional domain in the email pattern and the lookbehind in the IP pattern do not affect results.
# They prevent the regex engine from rescanning a long run of letters or digits from each of its characters.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}


class Span(NamedTuple):
    """A span of PII, with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def reading_order(span: Span) -> tuple[int, int]:
    return span.start, PII_KINDS.index(span.kind)


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall(r"\d", value)]


def luhn_remainder(digits: list[int]) -> int:
    """Return the Luhn checksum modulo 10, which is zero if the check digit is valid."""
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    digits = _extract_digits(value)
    return (
        12 <= len(digits) <= 19 and not luhn_remainder(digits)
        if kind == "card"
        else 9 <= len(digits) <= 15
    )


def find_rule_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches per kind. Invalid matches are dropped without trying shorter ones."""
    has_digit = re.search("[0-9]", text) is not None
    spans = [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if _is_valid(kind, match[0])
    ]
    return sorted(spans, key=reading_order)


def is_plausible(kind: str, value: str) -> bool:
    """Check whether the value could be PII of the given kind, regardless of formatting.

    An email address needs a local part, a domain and a TLD, separated by more than whitespace, within 254 characters.
    An IP address needs valid numeric components, a card must pass the Luhn check, and a phone number needs 7 to 15 digits.
    """
    if kind == "email":
        parts = re.split(r"[^\w\s]|_|\b(?:at|dot)\b", value, flags=re.IGNORECASE)
        return sum(bool(part.strip()) for part in parts) >= 3 and len(value) <= 254
    if kind == "phone":
        return 7 <= len(_extract_digits(value)) <= 15
    if kind == "card":
        return _is_valid(kind, value)
    try:
        return not ipaddress.IPv6Address(value).is_unspecified
    except ValueError:
        octets = re.findall(r"\d+", value)
        return len(octets) == 4 and _is_valid(kind, ".".join(octets))
