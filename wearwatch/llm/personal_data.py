"""Detect PII (email addresses, IP addresses, card numbers and phone numbers) with patterns and a trained tagger."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    sequence,
    substring,
    xxhash64,
)

from wearwatch.llm.arrays import Ragged
from wearwatch.llm.blocks import TextBlock, sanitized_text
from wearwatch.llm.personal_patterns import KINDS, find_pattern_spans, is_plausible_pii
from wearwatch.llm.spans import Span, combine_spans, annotate_and_redact
from wearwatch.llm.tagger import (
    Tagger,
    encode_symbols,
    predict_tags,
    train,
    init_tagger,
)

BY_TAGGER = "tagger"
PIECE_LENGTH = 1000

_BATCH_WINDOWS = 32
_TRAINING_WINDOW = 96


def fit_tagger(examples: DataFrame, max_chunks: int = 6000, steps: int = 700) -> Tagger:
    """Train on ``text`` and ``spans`` (start, end, kind), labelled manually or by ``build_weakly_labelled_examples``.

    Texts are split into chunks of ``PIECE_LENGTH`` characters, of which at most ``max_chunks`` are sampled.
    Spans that are incomplete or of an unknown kind are ignored. Without training text, the tagger detects nothing.
    """
    starts = explode(sequence(lit(0), length("text") - 1, lit(PIECE_LENGTH))).alias(
        "offset"
    )
    texts = (
        examples.select(sanitized_text().alias("text"), "spans")
        .where("text != ''")
        .select("*", starts)
    )
    offset = col("offset")
    chunks = texts.select(
        substring("text", offset + 1, PIECE_LENGTH).alias("text"),
        F.filter(
            "spans",
            lambda span: (span["end"] > offset)
            & (span["start"] < offset + PIECE_LENGTH),
        ).alias("spans"),
        "offset",
    )
    sample = chunks.orderBy(xxhash64("text", "spans")).limit(max_chunks).collect()
    tagger = init_tagger(len(KINDS))
    if not sample:
        return tagger._replace(output=np.zeros_like(tagger.output))
    symbols = encode_symbols(
        np.frombuffer(
            "".join(f"{row.text}\n" for row in sample).encode("utf-32-le"), np.uint32
        )
    )
    return train(
        tagger,
        _sample_batches(symbols, np.concatenate([_encode_tags(row) for row in sample])),
        steps,
    )


def scan_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``spans`` (start, end, kind, found_by), sorted by position, and ``redacted_text`` to every row.

    Pattern matches are always reported. The tagger runs on every character, and its spans are added if they overlap
    no pattern match and pass validation for their kind, such as the Luhn checksum. Ties go to the lower tag index.

    Null and empty texts have no spans and are unchanged. Each row's full text is scanned independently, so null ids
    and duplicates are safe. Other columns are preserved unless their names collide. Empty input gives empty output.
    """

    def find_spans(block: TextBlock) -> dict[int, list[Span]]:
        spans_by_row = {row: spans for row, _, spans in find_pattern_spans(block)}
        for row, spans in _decode_spans(
            Ragged(predict_tags(tagger, block.code_points), block.code_points.offsets)
        ).items():
            text = block.texts[row].as_py()
            valid_spans = (
                span
                for span in spans
                if is_plausible_pii(span.kind, text[span.start : span.end])
            )
            spans_by_row[row] = combine_spans(spans_by_row.get(row, []), valid_spans)
        return spans_by_row

    return annotate_and_redact(docs, find_spans, lambda span: f"[{span.kind.upper()}]")


def _encode_tags(chunk: Row) -> np.ndarray:
    """Encode a chunk's spans as BIO tags, one per character plus one for the trailing newline."""
    tags = np.zeros(len(chunk.text) + 1, np.uint8)
    for span in chunk.spans or ():
        if span.kind in KINDS and span.start < span.end:
            begin_tag = 2 * KINDS.index(span.kind) + 1
            start = max(span.start - chunk.offset, 0)
            tags[:-1][start : span.end - chunk.offset] = begin_tag + 1
            tags[:-1][start : start + 1] = begin_tag
    return tags


def _sample_batches(
    symbols: np.ndarray, tags: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(0)
    while True:
        starts = rng.integers(len(symbols), size=_BATCH_WINDOWS)
        indices = (starts + np.arange(_TRAINING_WINDOW)[:, None]) % len(symbols)
        yield symbols[indices], tags[indices]


def _decode_spans(tags: Ragged) -> dict[int, list[Span]]:
    """Decode BIO tags into spans, keyed by row. An inside tag that does not continue a span starts a new one."""
    indices = np.flatnonzero(tags.values)
    kinds, is_inside = np.divmod(tags.values[indices] - 1, 2)
    rows = np.searchsorted(tags.offsets, indices, side="right") - 1
    is_start = np.ones(len(indices), bool)
    is_start[1:] = (
        (is_inside[1:] == 0)
        | (np.diff(indices) > 1)
        | (kinds[1:] != kinds[:-1])
        | (rows[1:] != rows[:-1])
    )
    indices -= tags.offsets[rows]
    spans = defaultdict(list)
    for first, last in zip(
        np.flatnonzero(is_start), np.flatnonzero(np.roll(is_start, -1)), strict=True
    ):
        spans[int(rows[first])].append(
            Span(
                int(indices[first]),
                int(indices[last]) + 1,
                KINDS[kinds[first]],
                BY_TAGGER,
            )
        )
    return spans
