"""Regex patterns for PII in standard formats, with validation checks to filter out false positives."""

import re
from collections.abc import Iterator

from wearwatch.llm.blocks import TextBlock
from wearwatch.llm.spans import Span

# The email pattern also consumes local parts with no domain, which are filtered out later. Together with the
# lookbehind in the IP pattern, this keeps matching linear on long runs of letters or digits.
_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = tuple(_PATTERNS)

_PREFILTER_PATTERN = r"@|[0-9][\x20().-]*[0-9][\x20().-]*[0-9][\x20().-]*[0-9]"
_NUMBER = re.compile("[0-9]+")
_EMAIL_ADDRESS = re.compile(
    r"(?>\w.*?(?:@|\bat\b)).*(?:\.|\bdot\b\W+)[^\W\d]{2,}", re.IGNORECASE
)

# Common top-level domains that are not everyday English words. A spelled-out address must end in one, because
# a sentence such as "look at the dot on the map" would otherwise match.
_TOP_LEVEL_DOMAINS = "biz com edu gov info mil net org au br ca ch cn de dk es eu fi fr io jp nl pl pt ru se uk".split()
_EMAIL_INDICATOR = re.compile(
    rf"[@(\[]|\b(?:{'|'.join(_TOP_LEVEL_DOMAINS)})\W*+\Z", re.IGNORECASE
)

# Lookup table for the Luhn checksum: the digit sum of each doubled digit.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def find_pattern_spans(block: TextBlock) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield (row index, text, sorted spans) per matching text. Matches are leftmost and non-overlapping per kind."""
    for row, text in block.containing(_PREFILTER_PATTERN):
        spans = [
            Span(*match.span(), kind)
            for kind, pattern in _PATTERNS.items()
            if kind != "email" or "@" in text
            for match in pattern.finditer(text)
            if (
                "@" in match[0] if kind == "email" else is_plausible_pii(kind, match[0])
            )
        ]
        if spans:
            yield row, text, sorted(spans)


def is_plausible_pii(kind: str, value: str) -> bool:
    """Return whether the value could be PII of the given kind, regardless of formatting."""
    if kind == "email":
        return bool(_EMAIL_ADDRESS.match(value) and _EMAIL_INDICATOR.search(value))
    digit_groups = _NUMBER.findall(value)
    if kind == "ip":
        return len(digit_groups) == 4 and all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in digit_groups
        )
    digits = "".join(digit_groups)
    if kind == "card":
        return 13 <= len(digits) <= 19 and _luhn_sum(digits) % 10 == 0
    return 9 <= len(digits) <= 15


def _luhn_sum(digits: str) -> int:
    """Compute the Luhn sum, which is a multiple of 10 for a valid card number."""
    return sum(
        _LUHN_DOUBLED_DIGITS[int(digit)] if index % 2 else int(digit)
        for index, digit in enumerate(reversed(digits))
    )
