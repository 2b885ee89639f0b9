"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc


class Mention(NamedTuple):
    """An entity mention with code point offsets. ``value`` is the entity's normalized form."""

    kind: str
    start: int
    end: int
    value: str


class _IdentifierDetector(NamedTuple):
    """``hint`` is a fast prefilter regex; ``value`` normalizes a match, or is None if invalid."""

    hint: str
    pattern: re.Pattern
    value: Callable[[str], str | None]


def _normalize_email(match: str) -> str | None:
    return match.lower() if "@" in match else None


def _normalize_ip(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalize_card(match: str) -> str | None:
    digits = re.sub("[^0-9]", "", match)
    return digits if 14 <= len(digits) <= 19 and _passes_luhn(digits) else None


def _normalize_phone(match: str) -> str | None:
    digits = re.sub("[^0-9]", "", match)
    return digits if 10 <= len(digits) <= 15 else None


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


# The email pattern also consumes local parts without a domain, and the IP pattern only matches at
# the start of a number. Neither affects the results, but both avoid rescanning a long sequence from
# every character.
_DETECTORS = {
    "email": _IdentifierDetector(
        r"@[A-Za-z0-9-]+\.",
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _normalize_email,
    ),
    "ip": _IdentifierDetector(
        r"\.[0-9]+\.[0-9]+\.",
        re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
        _normalize_ip,
    ),
    "card": _IdentifierDetector(
        r"([0-9][ -]?){14}", re.compile(r"[0-9](?:[ -]?[0-9])+"), _normalize_card
    ),
    "phone": _IdentifierDetector(
        r"\+[0-9]", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _normalize_phone
    ),
}

IDENTIFIER_KINDS = tuple(_DETECTORS)


def find_identifiers(texts: pa.Array) -> list[list[Mention]]:
    """Return the identifiers in each text, ordered by kind and then by position.

    Matches of the same kind do not overlap, and matches that fail validation are not rescanned for
    shorter matches.
    """
    mentions: list[list[Mention]] = [[] for _ in range(len(texts))]
    for kind, detector in _DETECTORS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.hint)
        ).tolist():
            mentions[row] += [
                Mention(kind, *match.span(), value)
                for match in detector.pattern.finditer(texts[row].as_py())
                if (value := detector.value(match[0]))
            ]
    return mentions
