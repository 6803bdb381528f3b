"""Size-bounded text blocks and helpers for applying block-level functions to a DataFrame."""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wearwatch.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

BLOCK_SIZE = 1 << 20
BLOCK_ROWS = 4096

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table that maps each byte to 1 if it matches the pattern and 0 otherwise."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NON_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")
CHARACTER_START = byte_class(rb"[^\x80-\xBF]")
UPPERCASE = byte_class(rb"[A-Z]")
LETTER = byte_class(rb"[A-Za-z\xC3-\xDF]")


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte chunks."""
    chunks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = (
        mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_idx = np.flatnonzero(lengths > 8)
    counts = (lengths[long_idx] - 1) // 8
    span_idx = np.repeat(long_idx, counts)
    offset = 8 * concat_ranges(np.ones_like(counts), counts)
    tails = (
        chunks[starts[span_idx] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offset, 8)]
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(mix64(tails) + offset.astype(np.uint64)), lengths_to_offsets(counts)[:-1]
    )
    return mix64(hashes)


class TextBlock:
    """A block of complete, non-null texts stored in one contiguous UTF-8 buffer."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts.cast(pa.large_string())
        _, offsets, data = self.texts.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(texts) + 1, 8 * self.texts.offset
        )
        self.data: bytes = data[offsets[0] : offsets[-1]].to_pybytes()
        self.bytes = Ragged(np.frombuffer(self.data, np.uint8), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.texts)

    @cached_property
    def code_points(self) -> Ragged:
        """The Unicode code points of each text."""
        points = np.frombuffer(self.data.decode().encode("utf-32-le"), np.uint32)
        return Ragged(points, lengths_to_offsets(self.count(CHARACTER_START)))

    def flags(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in the given byte class."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in the given byte class for each text."""
        return self.bytes.sums(self.flags(class_table))

    def runs(self, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return the start offsets (grouped by text) and end offsets of the maximal runs of True in ``mask``."""
        continues = np.zeros(len(mask) + 1, bool)
        continues[1:-1] = mask[1:] & mask[:-1]
        continues[self.bytes.offsets] = False
        starts = np.flatnonzero(mask & ~continues[:-1])
        return (
            Ragged(starts, np.searchsorted(starts, self.bytes.offsets)),
            np.flatnonzero(mask & ~continues[1:]) + 1,
        )

    def words(self, class_table: bytes = NON_WHITESPACE) -> Ragged:
        """Tokenize each text into maximal runs of a byte class and hash the tokens, with A-Z lowercased."""
        starts, ends = self.runs(self.flags(class_table))
        return Ragged(
            span_hashes(self.data.lower(), starts.values, ends), starts.offsets
        )

    def containing(self, pattern: str) -> Iterator[tuple[int, str]]:
        """Return (row index, text) for each text containing a match of an RE2 pattern. Runs in linear time."""
        indices = pc.indices_nonzero(pc.match_substring_regex(self.texts, pattern))
        return zip(
            indices.to_pylist(), self.texts.take(indices).to_pylist(), strict=True
        )


def slice_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``BLOCK_SIZE``. An oversized row gets its own slice, unsplit."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + BLOCK_SIZE, side="right")) - 1
        )
        end = min(max(max_end, start + 1), start + BLOCK_ROWS)
        yield slice(start, end)
        start = end


def text_blocks(texts: pa.Array) -> Iterator[TextBlock]:
    """Split texts into blocks, preserving order, so that intermediate arrays stay small."""
    return (
        TextBlock(texts[rows])
        for rows in slice_by_size(pc.binary_length(texts).to_numpy())
    )


def sanitized_text() -> Column:
    """Return the ``text`` column as all operators read it: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def text_digest() -> Column:
    """Return a 16-byte content hash that distinguishes texts even when their ids are duplicated or null."""
    return unhex(substring(sha2(sanitized_text(), 256), 1, 32))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at four blocks, unless the session already sets a limit.

    Spark defaults to 10,000 rows per batch, and a task holds several copies in both the JVM and Python.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * BLOCK_SIZE)


def annotate(
    docs: DataFrame,
    schema: str,
    compute: Callable[[Any], Mapping[str, Any]],
    source: Column | None = None,
    split: Callable[[pa.Array], Iterator[Any]] = text_blocks,
) -> DataFrame:
    """Add the columns in ``schema`` to every row without a shuffle, replacing columns with the same names.

    ``compute`` takes a block of texts and returns an array or list per column. To process an input other than
    the text, pass it as ``source`` along with a ``split`` function that splits each batch into blocks.
    """
    limit_arrow_batch_size(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in split(batch):
                result = compute(block)
                yield pa.StructArray.from_arrays(
                    [pa.array(result[f.name], f.type) for f in fields], fields=fields
                )

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for a downstream filter.
    compute_udf = arrow_udf(process_batches, output_schema).asNondeterministic()
    struct_col = f"packed_{uuid.uuid4().hex}"
    annotated = docs.withColumn(
        struct_col, compute_udf(sanitized_text() if source is None else source)
    )
    return annotated.withColumns(
        {name: col(struct_col)[name] for name in output_schema.names}
    ).drop(struct_col)
