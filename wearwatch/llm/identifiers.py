"""Linear-time detection of direct personal identifiers (PII) in a single text."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")

# Prefilter: every IP address, card and phone number lies within such a span, so one scan of the text covers all three.
_NUMERIC_SPAN_PATTERN = re.compile(r"[+0-9][ ().0-9+-]{6,}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A span of text given as code point offsets, with `end` exclusive."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return the PII spans in `text`, sorted by start offset and then by `PII_KINDS` order.

    Within a kind, matches are leftmost and non-overlapping. IP addresses must have no octet above 255, card
    numbers must have 12 to 19 digits and pass the Luhn check, and phone numbers must have 9 to 15 digits.
    A match that fails validation is dropped without retrying its substrings.
    """
    spans = list(_find_emails(text))
    for numeric_match in _NUMERIC_SPAN_PATTERN.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += (
                Span(kind, *match.span())
                for match in pattern.finditer(text, *numeric_match.span())
                if is_valid(match[0])
            )
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def get_entity_key(text: str, span: Span) -> str:
    """Return a canonical `kind:value` key: digits only for card and phone numbers, lowercase otherwise."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"


def _find_emails(text: str) -> Iterator[Span]:
    search_start = 0
    for domain_match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain_match.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain_match.start():
            yield Span("email", start, domain_match.end())
        search_start = (
            domain_match.end()
            if start < domain_match.start()
            else domain_match.start() + 1
        )


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    doubled_digit_sums = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(doubled_digit_sums)) % 10 == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15
