"""Detect credentials using regex patterns and sliding-window Shannon entropy."""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wearwatch.llm.blocks import TextBlock
from wearwatch.llm.spans import Span, find_gaps, annotate_and_redact

PATTERN_KINDS = ("assign", "access", "hex")
ENTROPY = "entropy"
MASK = "[SECRET]"

# Known secret patterns: credential assignments, cloud access key ids, and long hexadecimal keys.
_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = re.compile(
    rf"""({_SECRET_KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_VALUE_LENGTH = 8
_KEY_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{12,}"),
    "hex": re.compile("[0-9a-f]{32,}"),
}

_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet with its window size and entropy threshold, in bits per character."""

    alphabet: str
    window: int
    min_bits: float


# Hexadecimal, Base32 and Base64. Nearly all random keys of the window length meet these entropy thresholds.
CHARACTER_CLASSES = (
    CharacterClass("[0-9A-Fa-f]", window=24, min_bits=3.0),
    CharacterClass("[A-Z2-7]", window=24, min_bits=3.5),
    CharacterClass(_TOKEN_CHARACTER, window=20, min_bits=3.7),
)

# High-entropy strings that are not secrets. A pattern must match the entire candidate.
ALLOW_LIST = (
    # A UUID, on its own or at the end of a name or path.
    r"(?:.*[/_-])?[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    # The integrity digest of a web resource or a package.
    r"sha(?:1|256|384|512)-.*",
    # Placeholders and sequential characters.
    r"(?i:.*(?:example|placeholder|changeme|xxxxxx|abcdefgh|01234567).*)",
    # Numbers, words, and identifiers or paths made of words.
    r"(?:(?:(?:[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+|To|Of|By|Id|In|On)*+|[A-Z]++)[0-9]{0,4}+|[0-9]++)?(?:[+/_-]|$))++",
)


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the entropy, in bits per character, of each sliding window of an ASCII string in O(1) per step.

    For character counts c and window size n, the entropy is log2(n) - sum(c * log2(c)) / n. Each step updates
    only two counts.
    """
    # Use fixed-point arithmetic so rounding errors do not accumulate.
    scale = 1 << 40
    terms = [
        round(scale * count * math.log2(count or 1)) for count in range(window_size + 1)
    ]
    max_entropy = math.log2(window_size)
    counts = [0] * 128
    total = 0
    codes = text.encode("ascii")
    for end, incoming in enumerate(codes, 1):
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if end >= window_size:
            yield max_entropy - total / (scale * window_size)
            outgoing = codes[end - window_size]
            total -= terms[counts[outgoing]] - terms[counts[outgoing] - 1]
            counts[outgoing] -= 1


def scan_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``spans`` (start, end, kind, found_by), sorted by position, and ``redacted_text`` to every row.

    Pattern matches are always reported, leftmost and non-overlapping per kind. Every run of token characters outside
    those matches is a candidate, even if adjacent to one. A candidate is reported in full as kind ``entropy`` if any
    of its windows lies within a character class and meets or exceeds that class's threshold, unless it is allow-listed.

    Null or empty text has no spans and is left unchanged. Each row is scanned independently from its full text, so
    null ids and duplicate rows need no special handling. Existing columns are preserved unless an output column has
    the same name. Empty input produces empty output.
    """
    candidate_pattern = re.compile(
        f"{_TOKEN_CHARACTER}{{{min(char_class.window for char_class in char_classes)},}}"
    )
    class_patterns = [
        (re.compile(f"{char_class.alphabet}{{{char_class.window},}}"), char_class)
        for char_class in char_classes
    ]
    allow_patterns = [re.compile(entry) for entry in allow_list]
    prefilter_pattern = "|".join(
        [
            f"(?i:{_SECRET_KEYWORDS})",
            *(pattern.pattern for pattern in _KEY_PATTERNS.values()),
        ]
    )

    def is_secret(candidate: str) -> bool:
        has_high_entropy = any(
            entropy >= char_class.min_bits
            for pattern, char_class in class_patterns
            for substring in pattern.findall(candidate)
            for entropy in window_entropies(substring, char_class.window)
        )
        return has_high_entropy and not any(
            pattern.fullmatch(candidate) for pattern in allow_patterns
        )

    def find_spans(block: TextBlock) -> dict[int, list[Span]]:
        spans_by_row = {
            row: sorted(_find_pattern_spans(text))
            for row, text in block.containing(prefilter_pattern)
        }
        for row, text in block.containing(candidate_pattern.pattern):
            pattern_spans = spans_by_row.get(row, [])
            matches = (
                match
                for start, end in find_gaps(pattern_spans, len(text))
                for match in candidate_pattern.finditer(text, start, end)
            )
            spans_by_row[row] = sorted(
                pattern_spans
                + [
                    Span(*match.span(), ENTROPY, ENTROPY)
                    for match in matches
                    if is_secret(match[0])
                ]
            )
        return spans_by_row

    return annotate_and_redact(docs, find_spans, lambda span: MASK)


def _find_pattern_spans(text: str) -> Iterator[Span]:
    yield from (
        Span(*match.span(), "assign")
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_VALUE_LENGTH
    )
    for kind, pattern in _KEY_PATTERNS.items():
        yield from (Span(*match.span(), kind) for match in pattern.finditer(text))
