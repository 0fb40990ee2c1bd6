"""Detect personal data in standard formats in linear time, using regexes and validation rules."""

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A span of personal data. Offsets are in code points and `end` is exclusive."""

    kind: str
    start: int
    end: int


# The capture group is optional so that a failed candidate is consumed rather than rescanned.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, ordered by kind and start."""
    by_kind = {}
    if "@" in text:
        by_kind["email"] = [match for match in _EMAIL.finditer(text) if match[1]]
    if any(digit in text for digit in "0123456789"):
        by_kind["ip"] = [
            match
            for match in _IP.finditer(text)
            if match[1] and _has_valid_octets(match[0])
        ]
        by_kind["card"] = [
            match
            for match in _CARD.finditer(text)
            if _is_valid_card_number(extract_digits(match[0]))
        ]
        by_kind["phone"] = [
            m for m in _PHONE.finditer(text) if 9 <= len(extract_digits(m[0])) <= 15
        ]
    return [
        Span(kind, *match.span())
        for kind, matches in by_kind.items()
        for match in matches
    ]


def extract_digits(text: str) -> list[int]:
    """Return the ASCII digits in `text` as integers."""
    return [int(character) for character in text if "0" <= character <= "9"]


def _has_valid_octets(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card_number(digits: list[int]) -> bool:
    """Check that there are 13 to 19 digits and that they pass the Luhn checksum."""
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0
