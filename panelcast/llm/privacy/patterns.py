"""Regex-based PII detection: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehinds don't affect results; they avoid retrying at every character of a long run.
_NEXT_EMAIL = re.compile(rf"(?<!{_LOCAL_PART}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_LUHN_DOUBLES = str.maketrans("0123456789", "0246813579")


class Span(NamedTuple):
    """A text range in code point offsets; `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_pii(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, ordered by kind and start.

    IP octets must be at most 255. Card numbers need 13 to 19 digits and a valid Luhn checksum, and
    phone numbers need 9 to 15 digits. Invalid matches are dropped without retrying a shorter match.
    """
    matches_by_kind = (
        _find_emails(text),
        (match for match in _IP.finditer(text) if _is_valid_ip(match[0])),
        (
            match
            for match in _CARD.finditer(text)
            if _is_valid_card(_extract_digits(match[0]))
        ),
        (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    )
    return [
        Span(kind, *match.span())
        for kind, matches in zip(PII_KINDS, matches_by_kind)
        for match in matches
    ]


def normalise_entity(text: str, span: Span) -> str:
    """Return a canonical key for the span's entity, independent of its formatting."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"


def _find_emails(text: str) -> Iterator[re.Match]:
    pos, last_at_pos = 0, text.rfind("@")
    while pos < last_at_pos and (
        match := _EMAIL.match(text, pos) or _NEXT_EMAIL.search(text, pos)
    ):
        yield match
        pos = match.end()


def _extract_digits(value: str) -> str:
    return _NOT_DIGITS.sub("", value)


def _is_valid_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_valid_card(digits: str) -> bool:
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLES))) % 10 == 0
    )
