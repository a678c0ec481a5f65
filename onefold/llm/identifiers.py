"""Pattern-based detection of direct identifiers (PII) in text."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

import regex

# The leading assertions only skip start positions that cannot match, keeping the search linear on very long words.
EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP_ADDRESS = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9]+)+")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD_CHARACTER = r"[0-9A-Za-z\x80-\U0010FFFF]"
# Contribution of each doubled digit to the Luhn checksum.
LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class Detector(NamedTuple):
    """A regex with a match validator. It runs only on texts that contain one of the substrings in ``clues``."""

    kind: str
    clues: Iterable[str]
    pattern: re.Pattern | regex.Pattern
    accepts: Callable[[str], bool] = bool


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::2]))
        + sum(LUHN_DOUBLED_DIGITS[int(digit)] for digit in digits[1::2])
    ) % 10 == 0


def _is_phone_number(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


IDENTIFIER_DETECTORS = (
    Detector("email", "@", EMAIL),
    Detector("ip", "0123456789", IP_ADDRESS, _is_ip_address),
    Detector("card", "0123456789", CARD_NUMBER, _is_card_number),
    Detector("phone", "+", PHONE_NUMBER, _is_phone_number),
)


def build_named_entity_detector(names: Iterable[str]) -> Detector:
    """Build a detector that matches the given words or phrases on word boundaries, ignoring ASCII case."""
    alternation = "|".join(
        map(re.escape, sorted(filter(None, names), key=len, reverse=True))
    )
    pattern = re.compile(
        rf"(?<!{WORD_CHARACTER})(?:{alternation})(?!{WORD_CHARACTER})",
        re.ASCII | re.IGNORECASE,
    )
    return Detector("entity", [""] if alternation else [], pattern)


def find_entities(text: str, detectors: Iterable[Detector]) -> list[Span]:
    """Return each detector's leftmost, non-overlapping matches that pass validation, sorted by start, then detector."""
    spans = [
        Span(kind, *match.span())
        for kind, substrings, pattern, is_valid in detectors
        if any(substring in text for substring in substrings)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def normalize_entity(text: str, span: Span) -> str:
    """Return a span's canonical ``kind:value`` key: digits only for card and phone numbers, otherwise lowercased."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"
