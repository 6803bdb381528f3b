"""Word shingles and their min-max hash signatures (Ji and others, "Min-Max Hash for Jaccard Similarity", 2013).

Under a random permutation two sets have the same minimum with a chance that equals their Jaccard similarity, and
likewise the same maximum. Keeping both halves the number of permutations. The two events are negatively
correlated, so the estimate stays unbiased and its variance falls.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wearwatch.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    lengths_to_offsets,
    sequence_hashes,
)
from wearwatch.llm.blocks import TextBlock, text_blocks


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near copies, and how hard to look for them.

    They are if their sets of ``shingle_words`` consecutive words have a Jaccard similarity of ``percent`` or more.
    There are enough bands of ``band_rows`` values that a pair just at that similarity shares none with a chance
    of at most ``miss_rate``; for closer pairs the chance is far smaller.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 8
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def permutations(self) -> int:
        """How many permutations are evaluated. Each ``band_rows`` of them give a band of minima and one of maxima."""
        band_differs = max(1 - (self.percent / 100) ** self.band_rows, self.miss_rate)
        return self.band_rows * math.ceil(
            math.log(self.miss_rate) / math.log(band_differs) / 2
        )

    def sets(self, texts: pa.Array) -> Ragged:
        """The shingle sets of one text or more."""
        parts = [
            shingle_sets(block, self.shingle_words) for block in text_blocks(texts)
        ]
        lengths = np.concatenate([part.lengths for part in parts])
        return Ragged(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def reached(self, shared, left_size, right_size):
        """Whether sets of these sizes with so many common shingles are near copies. Takes arrays or columns."""
        return 100 * shared >= self.percent * (left_size + right_size - shared)


def shingle_sets(block: TextBlock, length: int) -> Ragged:
    """The distinct shingle hashes of each text. A text of fewer words, but not none, is one shingle."""
    words = block.words()
    shingles = words.ngrams(length).distinct()
    short = (words.lengths > 0) & (words.lengths < length)
    starts = words.offsets[:-1][short]
    lengths = words.lengths[short]
    whole = np.zeros(len(starts), np.uint64)
    for size in np.unique(lengths):
        whole[lengths == size] = sequence_hashes(
            words.values, starts[lengths == size], size
        )
    return Ragged(
        np.insert(shingles.values, shingles.offsets[:-1][short], whole),
        lengths_to_offsets(shingles.lengths + short),
    )


def signatures(sets: Ragged, permutations: int) -> np.ndarray:
    """A column per set that is not empty: its minimum under each permutation, then its maximum under each."""
    starts = sets.offsets[:-1][sets.lengths > 0]
    elements = (sets.values >> 32).astype(np.uint32)
    permuted = np.empty_like(elements)
    signature = np.empty((2, permutations, len(starts)), np.uint32)
    for place, seed in enumerate(
        mix64(np.arange(1, permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA).tolist()
    ):
        np.multiply(elements, seed >> 32 | 1, out=permuted)
        permuted += seed & 0xFFFFFFFF
        np.minimum.reduceat(permuted, starts, out=signature[0, place])
        np.maximum.reduceat(permuted, starts, out=signature[1, place])
    return signature.reshape(2 * permutations, len(starts))


def band_keys(sets: Ragged, similarity: SimilarityConfig) -> Ragged:
    """Per set, a hash of each band of its signature and the band's number. An empty set has none."""
    signature = signatures(sets, similarity.permutations)
    bands = len(signature) // similarity.band_rows
    keys = mix64(np.arange(1, bands + 1))[:, None]
    for row in range(similarity.band_rows):
        keys = mix64(keys + signature[row :: similarity.band_rows])
    return Ragged(keys.T.ravel(), lengths_to_offsets(bands * (sets.lengths > 0)))
