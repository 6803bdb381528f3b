"""SentencePiece encoding and decoding. Encoding uses dynamic programming over prefixes and runs in linear time.

A piece sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text.
Each prefix therefore has exactly one possible last piece: the one that ends there and is compatible with the last
piece of the preceding prefix. The encoder fills a table of these from left to right, then backtracks through it.
"""

import math
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wearwatch.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from wearwatch.llm.blocks import TextBlock, annotate, slice_by_size
from wearwatch.llm.piece_model import SPACE_MARK, PieceModel

# Per-task cache limits for encoded chunks and pair compatibility results.
CHUNK_CACHE_BYTES = 64 << 20
PAIR_CACHE_ENTRIES = 500_000

_ENTRY_OVERHEAD = 120
_NO_PIECE = -1
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids`` matching the sentencepiece library's output, without BOS or EOS ids.

    Null or empty text produces no ids. Each row is encoded independently from its full text, so null ids and duplicate
    rows need no special handling. Merge score ties go to the leftmost pair. Existing columns are preserved, except
    that ``token_ids`` is overwritten. Empty input produces empty output.
    """
    encoder = Encoder(model)
    return annotate(
        docs,
        "token_ids array<int>",
        lambda block: {"token_ids": encoder.encode(block).to_arrow()},
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column, matching the sentencepiece library's output.

    A null list is treated as empty, null or out-of-vocabulary ids map to the unknown piece, and each invalid UTF-8
    byte becomes U+FFFD. Existing columns are preserved, except that ``decoded_text`` is overwritten.
    """
    decoder = Decoder(model)

    def iter_id_blocks(id_lists: pa.Array) -> Iterator[Ragged]:
        return (
            Ragged.from_arrow(id_lists[row_slice])
            for row_slice in slice_by_size(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
        )

    input_col = col("token_ids").cast("array<int>")
    return annotate(
        df,
        "decoded_text string",
        lambda ids: {"decoded_text": decoder.decode(ids)},
        input_col,
        iter_id_blocks,
    )


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass through the Python worker."""
    encoder, decoder = Encoder(model), Decoder(model)

    def round_trip_block(block: TextBlock) -> dict[str, pa.Array]:
        ids = encoder.encode(block)
        return {"token_ids": ids.to_arrow(), "decoded_text": decoder.decode(ids)}

    return annotate(docs, "token_ids array<int>, decoded_text string", round_trip_block)


class Encoder:
    """BPE encoder with per-task lookup tables and caches, built lazily."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._chunks: dict[str, bytes] = {}
        self._chunk_bytes = 0
        self._pairs: dict[int, bool] = {}
        self._histories: dict[int, list[tuple[float, str, str]]] = {}

    def encode(self, block: TextBlock) -> Ragged:
        """Return token ids per text. Split at boundaries no piece can span, and encode each distinct chunk once."""
        texts = (
            pc.replace_substring(block.texts, SPACE_MARK, " ")
            if SPACE_MARK.encode() in block.data
            else block.texts
        )
        if self._model.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data = TextBlock(texts).bytes
        is_boundary = np.ones(len(data.values) + 1, bool)
        is_boundary[1:-1] = self._never_joined[
            data.values[:-1].astype(np.uint16) << 8 | data.values[1:]
        ]
        is_boundary[data.offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1,
            pa.py_buffer(chunk_offsets),
            pa.py_buffer(data.values),
        )
        chunks = chunks.dictionary_encode()

        chunk_cache = self._chunks
        packed_ids = [
            chunk_cache.get(chunk) or self._remember(chunk)
            for chunk in chunks.dictionary.to_numpy(False)
        ]
        token_counts = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        indices = chunks.indices.to_numpy()
        ids = np.frombuffer(b"".join(packed_ids), np.int32)[
            concat_ranges(
                lengths_to_offsets(token_counts)[indices], token_counts[indices]
            )
        ]
        return Ragged(
            ids,
            lengths_to_offsets(token_counts[indices])[
                np.searchsorted(chunk_offsets, data.offsets)
            ],
        )

    @cached_property
    def _never_joined(self) -> np.ndarray:
        """Mask of byte pairs that are safe to split because they never occur within a piece or a UTF-8 character."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._model.ids for pair in pairwise(piece.encode())
        }:
            can_split[pair] = False
        return can_split.ravel()

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for text, piece_id in self._model.ids.items():
            automaton.add_word(text, (piece_id, len(text)))
        automaton.make_automaton()
        return automaton

    def _remember(self, chunk: str) -> bytes:
        if self._chunk_bytes > CHUNK_CACHE_BYTES:
            self._chunks.clear()
            self._chunk_bytes = 0
        packed_ids = self._chunks[chunk] = self._encode_chunk(chunk).tobytes()
        self._chunk_bytes += len(chunk) + len(packed_ids) + _ENTRY_OVERHEAD
        return packed_ids

    def _encode_chunk(self, chunk: str) -> array:
        # last_piece[i] holds the (id, length) of the final piece of the prefix ending at character i. Characters
        # not covered by any piece keep the default, as does the sentinel at index -1 for the empty prefix.
        last_piece = [(_NO_PIECE, 1)] * (len(chunk) + 1)
        pair_cache = self._pairs
        vocab_size = len(self._model.surfaces)
        last_resolved = -1
        for end, match in self._automaton.iter(chunk):
            if end > last_resolved:
                piece_id, length = match
                pair_key = last_piece[end - length][0] * vocab_size + piece_id
                is_compatible = pair_cache.get(pair_key)
                if is_compatible is None:
                    if len(pair_cache) >= PAIR_CACHE_ENTRIES:
                        pair_cache.clear()
                    is_compatible = pair_cache[pair_key] = self._compatible(
                        *divmod(pair_key, vocab_size)
                    )
                if is_compatible:
                    last_piece[end], last_resolved = match, end

        ids, end = array("i"), len(chunk) - 1
        while end >= 0:
            piece_id, length = last_piece[end]
            if piece_id == _NO_PIECE:
                ids.extend(
                    self._model.byte_ids[byte] for byte in reversed(chunk[end].encode())
                )
            else:
                ids.append(piece_id)
            end -= length
        ids.reverse()
        return ids

    def _compatible(self, left_id: int, right_id: int) -> bool:
        """Return whether the pair's text encodes to the same two pieces, i.e. no cross-boundary merge takes priority."""
        right_history = self._history(right_id)
        if not right_history or left_id == _NO_PIECE:
            return bool(right_history)
        left_history = self._history(left_id)
        scores = self._model.scores
        left_step = right_step = 0
        while True:
            (left_score, _, left_symbol), (right_score, right_symbol, _) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_score = scores.get(left_symbol + right_symbol)
            if (
                boundary_score is not None
                and boundary_score > left_score
                and boundary_score >= right_score
            ):
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _history(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return a piece's merge history as one (next merge score, first symbol, last symbol) tuple per step.

        The history is empty if merging the piece's characters never produces the piece.
        """
        if piece_id not in self._histories:
            symbols = list(self._model.surfaces[piece_id].decode())
            steps = []
            while True:
                scores = [
                    self._model.scores.get(left + right, -math.inf)
                    for left, right in pairwise(symbols)
                ]
                best_score = max(scores, default=-math.inf)
                steps.append((best_score, symbols[0], symbols[-1]))
                if best_score == -math.inf:
                    break
                index = scores.index(best_score)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._histories[piece_id] = steps if len(symbols) == 1 else []
        return self._histories[piece_id]


class Decoder:
    """Decoder backed by a lookup table from token id to bytes."""

    def __init__(self, model: PieceModel) -> None:
        self._size = len(model.surfaces)
        self._unknown = model.unknown_id
        # The second half of the table is used for the first piece of each text and omits the dummy prefix space.
        initial_surfaces = list(model.surfaces)
        if model.dummy_prefix:
            for piece_id in model.ids.values():
                initial_surfaces[piece_id] = initial_surfaces[piece_id].removeprefix(
                    b" "
                )
        self._surfaces = pa.array(model.surfaces + initial_surfaces, pa.large_binary())
        self._visible = np.array([bool(surface) for surface in model.surfaces])

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each list of token ids to text."""
        piece_ids = np.where(
            (ids.values >= 0) & (ids.values < self._size), ids.values, self._unknown
        ).astype(np.int64)
        visible_ids = Ragged(piece_ids, ids.offsets).where(self._visible[piece_ids])
        visible_ids.values[
            visible_ids.offsets[:-1][visible_ids.lengths > 0]
        ] += self._size
        surface_lists = pa.LargeListArray.from_arrays(
            visible_ids.offsets, self._surfaces.take(visible_ids.values)
        )
        text_bytes = pc.binary_join(surface_lists, pa.scalar(b"", pa.large_binary()))
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            texts = (
                data.decode(errors="surrogateescape") for data in text_bytes.to_pylist()
            )
            return pa.array(
                [_ESCAPED_BYTE.sub("�", text) for text in texts], pa.string()
            )
