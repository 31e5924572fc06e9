"""Pattern-based PII detection for email addresses, IP addresses, card and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_PII_TYPES = ("email", "ip", "card", "phone")

# Characters allowed in an email's local part, then patterns for its domain and the other PII types.
MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """The type and location of a PII match. Offsets are in code points and `end` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return re.sub("[^0-9]", "", text)


def is_ip_address(text: str) -> bool:
    """Return whether every octet of a dotted-decimal string is at most 255."""
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_card_number(text: str) -> bool:
    """Return whether `text` has 13 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    if not 13 <= len(digits) <= 19:
        return False
    weighted = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def is_phone_number(text: str) -> bool:
    """Return whether `text` has 9 to 15 digits."""
    return 9 <= len(extract_digits(text)) <= 15


def has_digit(text: str) -> bool:
    """Return whether `text` has an ASCII digit. As a pre-filter, this is much faster than regex."""
    return any(digit in text for digit in string.digits)


def base_spans(text: str) -> list[Span]:
    """Return each PII type's leftmost non-overlapping matches that are valid, grouped by type."""
    spans = list(_find_email_spans(text))
    if has_digit(text):
        for pii_type, pattern, validator in (
            ("ip", IP_PATTERN, is_ip_address),
            ("card", CARD_PATTERN, is_card_number),
            ("phone", PHONE_PATTERN, is_phone_number),
        ):
            valid_matches = (
                match for match in pattern.finditer(text) if validator(match[0])
            )
            spans += [Span(pii_type, *match.span()) for match in valid_matches]
    return spans


def _find_email_spans(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each @; a regex would be quadratic on very long words."""
    min_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
