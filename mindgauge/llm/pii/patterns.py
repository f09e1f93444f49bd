"""Detect PII that regular expressions and validation rules can identify without context."""

import re
from collections.abc import Iterator

# The second alternative consumes a run in which no later start position could match either. This
# keeps the search linear on long runs of letters or digits.
_PATTERNS = {
    "email": r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
    "ip": r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]+)|[0-9]+",
    "card": r"([0-9](?:[ -]?[0-9])+)",
    "phone": r"(\+[0-9][ ().0-9-]+[0-9])",
}
PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each pattern's valid, leftmost non-overlapping matches.

    IP octets must be at most 255, card numbers must have 12 to 19 digits and pass the Luhn check,
    and phone numbers must have 9 to 15 digits. Substrings of an invalid match are not retried.
    """
    for kind, pattern in _PATTERNS.items():
        if kind != "email" or "@" in text:
            for match in re.finditer(pattern, text):
                if match[1] and _is_valid_match(kind, match[1]):
                    yield kind, *match.span()


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return re.sub("[^0-9]", "", text)


def is_card_number(digits: str) -> bool:
    """Return whether the string has 12 to 19 digits and a valid Luhn checksum."""
    if not 12 <= len(digits) <= 19:
        return False
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "card":
        return is_card_number(extract_digits(value))
    return kind == "email" or 9 <= len(extract_digits(value)) <= 15
