"""Detection of direct identifiers (PII): email addresses, IP addresses, card and phone numbers.

Each kind is matched independently, left to right and without overlaps, in linear time. A match
that fails validation is discarded, and its substrings are not retried.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span in code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return identifier spans sorted by start offset, then in ``IDENTIFIER_KINDS`` order.

    Spans of different kinds may overlap.
    """
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", IP_PATTERN, _is_ip),
            ("card", CARD_PATTERN, _is_card),
            ("phone", PHONE_PATTERN, _is_phone),
        ):
            spans += (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
    return sorted(spans, key=lambda span: span.start)


def normalise_identifier(text: str, span: Span) -> str:
    """Return a canonical ``kind:value`` key for the span, ignoring case and digit separators."""
    value = text[span.start : span.end].lower()
    return f"{span.kind}:{_digits(value) if span.kind in ('card', 'phone') else value}"


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part, to avoid rescanning long words."""
    search_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else start + 1


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""
    digits = _digits(value)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return 14 <= len(digits) <= 19 and sum(n // 10 + n % 10 for n in weighted) % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(_digits(value)) <= 15


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)
