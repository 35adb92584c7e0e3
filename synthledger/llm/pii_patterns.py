"""Detect fixed-format PII in linear time using regular expressions and checksum validation."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

# The domain in _EMAIL is optional so that a long string without one is scanned only once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_IP_PARTS = re.compile(r"\.".join([r"(?=[0-9])0*+([0-9]{0,3})"] * 4))
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")


class Span(NamedTuple):
    """A PII entity of type `kind`, covering code points from `start` to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def in_order(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, then by position in KINDS, with custom kinds last."""
    return sorted(
        spans, key=lambda span: (span.start, (*KINDS, span.kind).index(span.kind))
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping any that fail validation."""
    rules = (
        ("email", "@", _EMAIL, lambda candidate: "@" in candidate),
        ("ip", ".", _IP, is_ip),
        ("card", "", _CARD, is_card),
        (
            "phone",
            "+",
            _PHONE,
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    )
    return in_order(
        Span(kind, *match.span())
        for kind, required_substring, pattern, is_valid in rules
        if required_substring in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return _NOT_DIGITS.sub("", text)


def is_ip(text: str) -> bool:
    """Return whether the text is an IPv4 address: four dot-separated numbers from 0 to 255."""
    match = _IP_PARTS.fullmatch(text)
    return bool(match) and all(int(octet or 0) <= 255 for octet in match.groups())


def is_card(text: str) -> bool:
    """Return whether the text has 12 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_iban(text: str) -> bool:
    """Return whether the text, ignoring spaces, is an IBAN with valid check digits."""
    compact_iban = text.replace(" ", "")
    return bool(_IBAN.fullmatch(compact_iban)) and iban_remainder(compact_iban) == 1


def iban_remainder(compact_iban: str) -> int:
    """Compute the ISO 7064 mod 97-10 remainder, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(char, 36)) for char in compact_iban[4:] + compact_iban[:4]))
        % 97
    )
