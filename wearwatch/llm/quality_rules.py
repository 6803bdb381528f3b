"""Document quality filtering using heuristic rules and logistic regression on hashed word and character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from wearwatch.llm.arrays import Ragged, count_values_chunked
from wearwatch.llm.blocks import BLOCK_SIZE, TextBlock, annotate, text_blocks
from wearwatch.llm.learning import (
    Example,
    HashedModel,
    fit_hashed_model,
    labelled_sample,
    sigmoid,
)
from wearwatch.llm.text_counts import SCHEMA, text_counts
from wearwatch.sources.scratch import cached

BUCKET_BITS = 18
WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 3)

_LEARNING_RATE = 4.0
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5

    def failed_by(self, counts: dict[str, np.ndarray]) -> np.ndarray:
        """Return a mask of texts that are too short or too repetitive, regardless of model score."""
        word_counts = counts["n_words"]
        return (word_counts < self.min_words) | (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * word_counts
        )


def fit_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    max_rows: int = 5000,
    max_bytes: int = 32 << 20,
) -> HashedModel:
    """Fit a model to ``labels.quality`` (1 is good) on documents that pass the rules, as it only filters those.

    Training uses a sample of at most ``max_rows`` full texts. If their total size exceeds ``max_bytes``, the longest
    are dropped. Without usable labels, the model predicts a probability of 0.5 for every text.
    """
    examples = _build_training_examples(
        labelled_sample(docs, labels, "quality", max_rows), thresholds, max_bytes
    )
    return fit_hashed_model(examples, 1 << BUCKET_BITS, _LEARNING_RATE)[0]


def score_quality(
    docs: DataFrame,
    model: HashedModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the ``text_counts`` columns, ``base_failed``, ``quality_probability`` and ``kept`` to every row.

    ``kept`` is true if the document passes the heuristic rules and its probability is at or above the threshold.
    Null or empty text has no words and fails the rules. Each row is scored independently from its full text, so null
    ids and duplicate rows need no special handling. Existing columns are preserved unless an output column has the
    same name. Empty input produces empty output.
    """

    def score_block(block: TextBlock) -> dict[str, np.ndarray]:
        counts = text_counts(block)
        failed_rules = thresholds.failed_by(counts)
        probability = sigmoid(model.log_odds(*_extract_features(block)))
        keep_mask = ~failed_rules & (probability >= thresholds.min_probability)
        return counts | {
            "base_failed": failed_rules,
            "quality_probability": probability,
            "kept": keep_mask,
        }

    return annotate(
        docs,
        f"{SCHEMA}, base_failed boolean, quality_probability double, kept boolean",
        score_block,
    )


def _extract_features(block: TextBlock) -> tuple[Ragged, np.ndarray]:
    """Return each text's n-gram hash buckets and the square roots of their relative frequencies (unit L2 norm)."""
    # Keys pack the row index into the high bits and the bucket into the low bits. Blocks have few enough rows for 32-bit keys.
    row_prefixes = np.arange(len(block) + 1, dtype=np.uint32) << BUCKET_BITS
    unique_keys, counts = count_values_chunked(_keys(block, row_prefixes[:-1]))
    buckets = Ragged(
        unique_keys & (1 << BUCKET_BITS) - 1, np.searchsorted(unique_keys, row_prefixes)
    )
    return buckets, np.sqrt(
        counts / np.repeat(buckets.sums(counts), buckets.lengths), dtype=np.float32
    )


def _keys(block: TextBlock, row_prefixes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the keys of all n-grams, in multiple chunks if a text is longer than ``BLOCK_SIZE``."""
    word_ngrams = map(block.words().ngrams, WORD_NGRAMS)
    word_keys = [
        row_prefixes[ngrams.rows]
        | (ngrams.values >> 64 - BUCKET_BITS).astype(np.uint32)
        for ngrams in word_ngrams
    ]
    starts = range(0, max(len(block.code_points.values), 1), BLOCK_SIZE)
    for start, word_key_chunk in zip(
        starts, np.array_split(np.concatenate(word_keys), len(starts)), strict=True
    ):
        yield np.concatenate(
            [
                word_key_chunk,
                *_iter_character_ngram_keys(block.code_points, row_prefixes, start),
            ]
        )


def _iter_character_ngram_keys(
    code_points: Ragged, row_prefixes: np.ndarray, start: int
) -> Iterator[np.ndarray]:
    """Yield keys for character n-grams starting in ``[start, start + BLOCK_SIZE)``, one array per n-gram length."""
    end = start + BLOCK_SIZE + max(CHARACTER_NGRAMS) - 1
    values = code_points.values[start:end]
    char_row_prefixes = np.repeat(
        row_prefixes, np.diff(code_points.offsets.clip(start, end))
    )
    hashes = values * _GOLDEN_RATIO_32
    for length in range(2, max(CHARACTER_NGRAMS) + 1):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + values[length - 1 :]
        ) * _GOLDEN_RATIO_32
        if length in CHARACTER_NGRAMS:
            end_row_prefixes = char_row_prefixes[length - 1 :][:BLOCK_SIZE]
            yield (end_row_prefixes | hashes[:BLOCK_SIZE] >> 32 - BUCKET_BITS)[
                end_row_prefixes == char_row_prefixes[: len(end_row_prefixes)]
            ]


def _build_training_examples(
    sample_df: DataFrame, thresholds: QualityThresholds, max_bytes: int
) -> list[Example]:
    size_col = octet_length("text")
    with cached(sample_df):
        sizes = np.sort(sample_df.select(size_col).toArrow()[0].to_numpy())
        size_cutoff = sizes[np.cumsum(sizes) > max_bytes].min(
            initial=np.iinfo(np.int32).max
        )
        table = sample_df.where(size_col < int(size_cutoff)).toArrow().sort_by("doc_id")
    examples = []
    labels = iter(table["label"].to_pylist())
    for block in text_blocks(table["text"].combine_chunks()):
        buckets, values = _extract_features(block)
        split_indices = buckets.offsets[1:-1]
        rows = zip(
            np.split(buckets.values, split_indices),
            np.split(values, split_indices),
            labels,
            strict=False,
        )
        failed_rules = thresholds.failed_by(text_counts(block))
        examples += [
            row for row, failed in zip(rows, failed_rules, strict=True) if not failed
        ]
    return examples
