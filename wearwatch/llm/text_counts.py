"""Word, symbol and repetition counts for detecting low-content and machine-generated text."""

import numpy as np

from wearwatch.llm.arrays import Ragged, sequence_hashes
from wearwatch.llm.blocks import NON_WHITESPACE, TextBlock, byte_class, span_hashes

SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
REPEAT_WINDOW = 3

_WORD_CHARACTER = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOL = byte_class(rb"[#*$%&|<>]")
_NON_NEWLINE = byte_class(rb"[^\n]")


def text_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """Compute the ``SCHEMA`` columns for each text. Words are split on ASCII whitespace and are case-sensitive.

    ``word_chars`` counts characters in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words covered by any trigram that occurs more than once in the text.
    """
    starts, ends = block.runs(block.flags(NON_WHITESPACE))
    word_hashes = Ragged(span_hashes(block.data, starts.values, ends), starts.offsets)
    return {
        "n_words": word_hashes.lengths,
        "word_chars": block.count(_WORD_CHARACTER),
        "n_symbols": block.count(_SYMBOL),
        "n_dup_lines": _count_duplicate_lines(block, starts.values),
        "n_repeat_words": _count_repeated_words(word_hashes),
    }


def _count_duplicate_lines(block: TextBlock, word_starts: np.ndarray) -> np.ndarray:
    starts, ends = block.runs(block.flags(_NON_NEWLINE))
    has_word = np.searchsorted(word_starts, ends) > np.searchsorted(
        word_starts, starts.values
    )
    line_hashes = Ragged(
        span_hashes(block.data, starts.values, ends), starts.offsets
    ).where(has_word)
    return line_hashes.sums(line_hashes.repeats()[0])


def _count_repeated_words(word_hashes: Ragged) -> np.ndarray:
    starts = word_hashes.windows(REPEAT_WINDOW)
    ngram_hashes = Ragged(
        sequence_hashes(word_hashes.values, starts.values, REPEAT_WINDOW),
        starts.offsets,
    )
    repeated_starts = starts.values[ngram_hashes.repeats()[1]]
    in_repeated_ngram = np.zeros(len(word_hashes.values), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_ngram[repeated_starts + offset] = True
    return word_hashes.sums(in_repeated_ngram)
