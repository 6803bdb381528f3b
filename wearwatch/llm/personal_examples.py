"""Generate labelled spans for training the PII tagger on an unannotated corpus.

Corpus passages are weakly labelled with the regex patterns. To help the tagger generalize beyond those patterns,
other passages are augmented with synthetic PII in alternative formats and with hard negatives that resemble it.
"""

import re
import string
import zlib
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import size, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearwatch.llm.blocks import text_blocks, sanitized_text
from wearwatch.llm.learning import uniform_hash
from wearwatch.llm.personal_patterns import KINDS, find_pattern_spans
from wearwatch.llm.spans import SPANS_SCHEMA, Span

PASSAGE_LENGTH = 240
LABELLED_WEIGHT = 4
VALUES_PER_WORD = 0.12

# Template placeholders: # is a digit, N a number up to 255, W a word, I an initial, U a username template,
# T a top-level domain, H a random hexadecimal key, and K a random uppercase alphanumeric key.
USERNAME_TEMPLATES = ("W", "W##", "W.W", "W.W##", "W.##", "I.W", "W.I", "W_W")
PII_TEMPLATES = {
    "email": (
        "U@W.T",
        "U@W.W.T",
        "W at W dot T",
        "U at W dot T",
        "U [at] W [dot] T",
        "U [at] W# [dot] W [dot] T",
        "U(at)W(dot)T",
        "U (at) W.T",
        "U[at]W.T",
        "U @ W.T",
    ),
    "ip": ("N.N.N.N", "N[.]N[.]N[.]N", "N.N.N[.]N", "N dot N dot N dot N"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0## #### ####",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "####-##-##",
    "####-##-## ##:##:##",
    "##/##/####",
    "##.##.####",
    "at ##:##",
    "(####)",
    "####-####",
    "N",
    "N N N",
    "N, N, N, N",
    "#.#.N",
    "#.########",
    "$#,###,###.##",
    "######",
    "##########",
    "isbn ###-#-####-####-#",
    "https://W.T/W/####",
    "at W.T",
    "@W",
    "W dot W",
    "[N]",
    "(W)",
    'W = "H"',
    "W=H",
    "K",
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io")


def build_weakly_labelled_examples(
    docs: DataFrame, max_passages: int = 6000
) -> DataFrame:
    """Return ``text`` and ``spans`` for up to ``max_passages`` distinct passages, hash-sampled from the whole corpus.

    Passages with a pattern match are ``LABELLED_WEIGHT`` times as likely to be sampled and are left unchanged.
    The rest are augmented with synthetic values.
    """
    schema = StructType.fromDDL(f"text string, spans {SPANS_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block for batch in batches for block in text_blocks(batch["text"])
        ):
            spans_by_row = {row: spans for row, _, spans in find_pattern_spans(block)}
            passages = [
                _sample_passage(text, spans_by_row.get(row, []))
                for row, text in enumerate(block.texts.to_pylist())
                if text
            ]
            yield pa.RecordBatch.from_pylist(passages, arrow_schema)

    def augment_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row if row["spans"] else _inject_synthetic_values(row["text"])
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    candidates_df = docs.where(
        uniform_hash("doc_id", "text")
        <= LABELLED_WEIGHT * max_passages / max(docs.count(), 1)
    )
    passages_df = (
        candidates_df.select(sanitized_text().alias("text"))
        .mapInArrow(extract_passages, schema)
        .distinct()
    )
    sampling_key = uniform_hash("text") / when(
        size("spans") > 0, LABELLED_WEIGHT
    ).otherwise(1)
    return (
        passages_df.orderBy(sampling_key, "text")
        .limit(max_passages)
        .mapInArrow(augment_passages, schema)
    )


def _sample_passage(text: str, spans: list[Span]) -> dict[str, object]:
    """Extract a passage around one of the spans, or at a hash-derived position if there are none."""
    text_hash = zlib.crc32(text.encode())
    middle = spans[text_hash % len(spans)].start if spans else text_hash % len(text)
    start = max(middle - PASSAGE_LENGTH // 2, 0)
    end = start + PASSAGE_LENGTH
    clipped_spans = [
        span._replace(start=max(span.start - start, 0), end=min(span.end, end) - start)
        for span in spans
        if span.start < end and span.end > start
    ]
    return {"text": text[start:end], "spans": clipped_spans}


def _inject_synthetic_values(passage: str) -> dict[str, object]:
    rng = Random(passage)
    words = re.findall("[a-z]{3,12}", passage)
    text, spans = "", []
    for token in re.findall(r"\S*\s*", passage):
        if (not text or text[-1].isspace()) and rng.random() < VALUES_PER_WORD:
            kind = rng.choice([*KINDS, "email", None, None, None])
            value = _generate_synthetic_value(
                rng.choice(PII_TEMPLATES[kind] if kind else HARD_NEGATIVE_TEMPLATES),
                words,
                rng,
            )
            if kind:
                spans.append(
                    Span(len(text), len(text) + len(value), kind, "made up")._asdict()
                )
            text += value + rng.choice([" ", " ", " ", ". ", ", ", "\n", ".\n"])
        text += token
    return {"text": text, "spans": spans}


def _generate_synthetic_value(template: str, words: list[str], rng: Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    generators = {
        "#": lambda: random_string(string.digits, 1, 1),
        "N": lambda: str(rng.randrange(rng.choice([10, 100, 256]))),
        "W": lambda: (
            rng.choice(words)
            if words and rng.random() < 0.5
            else random_string(string.ascii_lowercase, 3, 9)
        ),
        "I": lambda: random_string(string.ascii_lowercase, 1, 1),
        "U": lambda: _generate_synthetic_value(
            rng.choice(USERNAME_TEMPLATES), words, rng
        ),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        "H": lambda: random_string("0123456789abcdef", 8, 40),
        "K": lambda: random_string(string.ascii_uppercase + string.digits, 8, 24),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
