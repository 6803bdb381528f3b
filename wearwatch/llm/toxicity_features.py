"""Dense features for toxicity classification."""

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wearwatch.llm.arrays import Ragged, lengths_to_offsets, tally
from wearwatch.llm.blocks import UPPERCASE, LETTER, TextBlock, byte_class

# Common English insults. Additional terms, in any language, are learned from labelled texts.
INSULTS = """
    asshole bastard bitch clown creep cretin disgusting dumb dumbass fool freak garbage idiot idiots imbecile jerk
    loser losers moron morons pathetic scum scumbag stupid trash ugly useless worthless
""".split()

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = """
    you your yours yourself u ur tu toi ton ta tes vous votre vos du dich dir dein deine euch euer tú te tus usted
    ustedes vosotros
""".split()

# A term is either a whole word with a trailing space or a word prefix, which also matches inflected forms.
STEM_LENGTHS = range(3, 10)
EVIDENCE_TIERS = (4.0, 8.0, 16.0)
MAX_PROXIMITY_WORDS = 5

FEATURES = (
    "log_words",
    "insult_density",
    *(f"learnt_density_{tier:g}" for tier in EVIDENCE_TIERS),
    "strongest_evidence",
    "abuse_density",
    "abuse_count",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "shouted_word_rate",
    "exclamation_rate",
    "punctuation_rate",
    "disguise_rate",
    "stretch_rate",
)

# Map leetspeak digits and symbols, used to evade filters, back to the letters they replace.
_LEETSPEAK_TRANSLATION = bytes.maketrans(b"013457@$", b"oieastas")
_OBFUSCATION_CHARACTER = byte_class(rb"[013457@$*!]")
_WORD_CHARACTER = byte_class(rb"[A-Za-z013457@$\x80-\xFF]")
_EXCLAMATION = byte_class(rb"[!?]")
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"


def count_terms(block: TextBlock) -> pa.Array:
    """Return each text's term frequencies as a list of (``term``, ``uses``) structs."""
    words, word_ids, word_forms = _tokenize_and_stem(block)
    encoded = pa.concat_arrays(word_forms).dictionary_encode()
    vocab_size = max(len(encoded.dictionary), 1)
    codes = encoded.indices.to_numpy().reshape(len(word_forms), -1)[:, word_ids]
    is_distinct_form = codes != codes[0]
    is_distinct_form[0] = True
    row_term_keys, counts = tally((words.rows * vocab_size + codes)[is_distinct_form])
    row_ids, term_ids = np.divmod(row_term_keys, vocab_size)
    entries = pa.StructArray.from_arrays(
        [encoded.dictionary.take(term_ids).cast(pa.string()), counts], ["term", "uses"]
    )
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(row_ids, np.arange(len(block) + 1)), pa.int32()),
        entries,
    )


def extract_features(block: TextBlock, lexicon: Mapping[str, float]) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. ``lexicon`` maps learned terms to their toxicity evidence scores."""
    words, word_ids, word_forms = _tokenize_and_stem(block)
    terms = pa.array(list(lexicon), pa.large_string())
    weights = np.array([*lexicon.values(), 0.0])
    evidence = reduce(
        np.maximum,
        (
            weights[pc.index_in(forms, terms).fill_null(-1).to_numpy()]
            for forms in word_forms
        ),
    )
    evidence = evidence[word_ids]
    is_insult = _is_in_word_list(word_forms[0], INSULTS)[word_ids]
    is_second_person = _is_in_word_list(word_forms[0], SECOND_PERSON)[word_ids]
    is_abusive = is_insult | (evidence >= EVIDENCE_TIERS[1])

    data, is_letter = block.bytes, block.flags(LETTER)
    is_interior = np.ones(len(is_letter), bool)
    is_interior[data.offsets[:-1][data.lengths > 0]] = is_interior[
        data.offsets[1:][data.lengths > 0] - 1
    ] = False
    is_between_letters = is_interior & np.roll(is_letter, 1) & np.roll(is_letter, -1)
    is_tripled = (data.values == np.roll(data.values, 1)) & (
        data.values == np.roll(data.values, -1)
    )
    uppercase_starts, uppercase_ends = block.runs(block.flags(UPPERCASE))

    per_word = 1 / np.maximum(words.lengths, 1)
    per_letter = 1 / np.maximum(data.sums(is_letter), 1)
    columns = [
        np.log1p(words.lengths),
        words.sums(is_insult) * per_word,
        *(words.sums(evidence >= tier) * per_word for tier in EVIDENCE_TIERS),
        words.reduce(np.maximum, evidence),
        words.sums(is_abusive) * per_word,
        words.sums(is_abusive),
        words.sums(is_second_person) * per_word,
        _compute_proximity(words, is_abusive, is_second_person),
        block.count(UPPERCASE) * per_letter,
        uppercase_starts.sums(uppercase_ends - uppercase_starts.values >= 3) * per_word,
        block.count(_EXCLAMATION) * per_word,
        block.count(_PUNCTUATION) * per_word,
        data.sums(is_between_letters & block.flags(_OBFUSCATION_CHARACTER)) * per_word,
        data.sums(is_between_letters & is_tripled) * per_word,
    ]
    return np.column_stack(columns)


def _tokenize_and_stem(block: TextBlock) -> tuple[Ragged, np.ndarray, list[pa.Array]]:
    """Return word offsets per text, each word's vocabulary index, and the vocabulary followed by its stems by length."""
    normalized = TextBlock(
        pc.utf8_lower(
            pc.replace_substring_regex(block.texts, _UNICODE_PUNCTUATION, " ")
        )
    )
    is_word_char = normalized.flags(_WORD_CHARACTER)
    starts, ends = normalized.runs(is_word_char)
    word_bytes = np.frombuffer(
        normalized.data.translate(_LEETSPEAK_TRANSLATION), np.uint8
    )[is_word_char]
    delimited_bytes = np.insert(word_bytes, np.cumsum(ends - starts.values), ord(" "))
    offsets = lengths_to_offsets(ends - starts.values + 1)
    words = pa.LargeStringArray.from_buffers(
        len(ends), pa.py_buffer(offsets), pa.py_buffer(delimited_bytes)
    )
    encoded = words.dictionary_encode()
    stems = (
        pc.utf8_slice_codeunits(encoded.dictionary, 0, length)
        for length in STEM_LENGTHS
    )
    return starts, encoded.indices.to_numpy(), [encoded.dictionary, *stems]


def _is_in_word_list(words: pa.Array, word_list: list[str]) -> np.ndarray:
    return pc.is_in(
        words, pa.array([f"{word} " for word in word_list], words.type)
    ).to_numpy(zero_copy_only=False)


def _compute_proximity(
    words: Ragged, is_abusive: np.ndarray, is_second_person: np.ndarray
) -> np.ndarray:
    """Return each text's inverse minimum word distance between an abusive word and a second-person pronoun.

    The result is 0 if no such pair is within ``MAX_PROXIMITY_WORDS``.
    """
    abusive_positions = np.flatnonzero(is_abusive)
    proximity = np.zeros(len(words.lengths))
    for distance in range(MAX_PROXIMITY_WORDS, 0, -1):
        for neighbours in (abusive_positions - distance, abusive_positions + distance):
            row_ids = words.rows[abusive_positions]
            in_bounds = (neighbours >= words.offsets[row_ids]) & (
                neighbours < words.offsets[row_ids + 1]
            )
            proximity[row_ids[in_bounds][is_second_person[neighbours[in_bounds]]]] = (
                1 / distance
            )
    return proximity
