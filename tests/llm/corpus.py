"""Small test corpora and helpers. All texts are synthetic."""

import hashlib
import random
import re
import string
import tracemalloc

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wearwatch.llm.blocks import TextBlock
from wearwatch.sources.scratch import create_small_dataframe

_SYLLABLES = "ba ce di fo gu ha ji ko lu me ni po ra se tu vi wo zé".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# The operators' output and intermediate column names, plus one name that needs quoting.
CONFLICTING_COLUMNS = "kept spans score toxicity features label prediction probability digest key row node count lines".split()
CONFLICTING_COLUMNS += [
    "token_ids",
    "n_words",
    "windows",
    "held_out",
    "content",
    "redacted_text",
    "odd.name",
]


def generate_text(seed: object, num_words: int = 80) -> str:
    """Generate synthetic text with 12 words per line, deterministic for a given seed."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


# Exceeds the size of a single text block.
LONG_TEXT = generate_text("long", 230_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "É é no break \x00 \U0001f600 İ ſ K ▁ \x1c\x85"),
    (6, generate_text(6)),
    (6, generate_text(6)),
    (6, generate_text("same id, other text")),
    (None, generate_text("no id")),
    (None, None),
    (-7, generate_text(6).upper()),
    (2**62, LONG_TEXT),
    (8, "x" * 50_000),
]


def make_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    column_names = re.findall(r"(?:^|, )(\w+) ", schema)
    return create_small_dataframe(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    ).coalesce(2)


def make_docs(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def peak_bytes_per_character(func) -> float:
    """Measure the peak bytes per character ``func`` allocates on a single-text block of about 6 million characters."""
    block = TextBlock(pa.array([5 * LONG_TEXT]))
    tracemalloc.start()
    try:
        func(block)
        return tracemalloc.get_traced_memory()[1] / (5 * len(LONG_TEXT))
    finally:
        tracemalloc.stop()


def digest(values) -> str:
    """Return the SHA-256 hex digest of the comma-joined values."""
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()
