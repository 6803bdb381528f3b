"""Utilities for annotating and redacting text spans."""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from wearwatch.llm.blocks import TextBlock, annotate

SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, found_by: string>>"
FOUND_BY_PATTERN = "pattern"


class Span(NamedTuple):
    """A half-open character range ``[start, end)``, measured in code points."""

    start: int
    end: int
    kind: str
    found_by: str = FOUND_BY_PATTERN


def combine_spans(
    primary_spans: Iterable[Span], candidate_spans: Iterable[Span]
) -> list[Span]:
    """Return all primary spans plus the candidates that overlap none of them, sorted by position."""
    sorted_spans = sorted(primary_spans)
    starts = [span.start for span in sorted_spans]
    running_max_end = list(
        accumulate((span.end for span in sorted_spans), max, initial=0)
    )
    return sorted(
        sorted_spans
        + [
            span
            for span in candidate_spans
            if running_max_end[bisect_left(starts, span.end)] <= span.start
        ]
    )


def find_gaps(spans: Sequence[Span], text_length: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each range of text not covered by a span. ``spans`` must be sorted by position."""
    cursor = 0
    for span in spans:
        if span.start > cursor:
            yield cursor, span.start
        cursor = max(cursor, span.end)
    if cursor < text_length:
        yield cursor, text_length


def redact_text(
    text: str, spans: Sequence[Span], mask_fn: Callable[[Span], str]
) -> str:
    """Replace each span with a mask. ``spans`` must be sorted by position; overlapping spans share one mask."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], mask_fn(span)]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def annotate_and_redact(
    docs: DataFrame,
    find_spans: Callable[[TextBlock], Mapping[int, Sequence[Span]]],
    mask_fn: Callable[[Span], str],
) -> DataFrame:
    """Add ``spans`` and ``redacted_text`` using ``find_spans``, which returns spans keyed by row index.

    Only modified texts are sent back from the Python worker.
    """

    def redact_block(block: TextBlock) -> dict[str, list[Any]]:
        spans = [[]] * len(block)
        redacted_texts = [None] * len(block)
        for row, row_spans in find_spans(block).items():
            if row_spans:
                spans[row], redacted_texts[row] = row_spans, redact_text(
                    block.texts[row].as_py(), row_spans, mask_fn
                )
        return {"spans": spans, "redacted_text": redacted_texts}

    annotated_df = annotate(
        docs, f"spans {SPANS_SCHEMA}, redacted_text string", redact_block
    )
    return annotated_df.withColumn("redacted_text", coalesce("redacted_text", "text"))
