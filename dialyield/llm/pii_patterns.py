"""Regex-based PII detection. Runs on executors, in time linear in the text length."""

import re
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL = re.compile(rb"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# The lookbehinds are only an optimisation: they avoid retrying at every offset of a failed run.
_NEXT_EMAIL = re.compile(rb"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield a (kind, start, end) byte span for each leftmost match that passes validation."""
    if b"@" in text:
        end = 0
        while match := _EMAIL.match(text, end) or _NEXT_EMAIL.search(text, end):
            end = match.end()
            yield "email", match.start(), end
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, is_card),
        ("phone", _PHONE, _is_phone),
    ):
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield kind, *match.span()


def _is_ip(found: bytes) -> bool:
    return all(int(octet.lstrip(b"0")[:4] or 0) <= 255 for octet in found.split(b"."))


def is_card(found: bytes) -> bool:
    """Return whether the match has 16 to 19 digits and passes the Luhn check."""
    digits = found.translate(None, b" -")
    if not 16 <= len(digits) <= 19:
        return False
    values = [digit - ord("0") for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _is_phone(found: bytes) -> bool:
    return 8 <= len(found.translate(None, b"+ ().-")) <= 15
