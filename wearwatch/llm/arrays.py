"""NumPy utilities for ragged arrays and 64-bit hashing."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flat array, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that differ from the previous value. The first element is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(change_mask(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def count_values_chunked(chunks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Count values as `tally` does across one or more chunks, holding one chunk in memory at a time."""
    chunk_results = map(tally, chunks)
    values, counts = next(chunk_results)
    for chunk_values, chunk_counts in chunk_results:
        values, inverse_indices = np.unique(
            np.concatenate([values, chunk_values]), return_inverse=True
        )
        counts = np.bincount(
            inverse_indices, np.concatenate([counts, chunk_counts])
        ).astype(np.int64)
    return values, counts


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Combine the ``length`` consecutive hashes at each start index into one order-sensitive hash."""
    combined = hashes[starts]
    for offset in range(1, length):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset:][starts]
    return mix64(combined)


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow list array. Null lists become empty rows."""
        lengths = list_array.value_lengths().fill_null(0).to_numpy()
        return cls(
            list_array.flatten().to_numpy(zero_copy_only=False),
            lengths_to_offsets(lengths),
        )

    @classmethod
    def from_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, row_count: int
    ) -> "Ragged":
        """Group values by row index, preserving their order within each row."""
        return cls(
            values[np.argsort(row_indices, kind="stable")],
            lengths_to_offsets(np.bincount(row_indices, minlength=row_count)),
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def reduce(self, ufunc: np.ufunc, operands: np.ndarray) -> np.ndarray:
        """Reduce ``operands``, an array aligned with ``values``, per row using ``ufunc``. Empty rows yield 0."""
        result = np.zeros(
            len(self.lengths), np.float64 if operands.dtype.kind == "f" else np.int64
        )
        non_empty = self.lengths > 0
        result[non_empty] = ufunc.reduceat(
            operands, self.offsets[:-1][non_empty], dtype=result.dtype
        )
        return result

    def sums(self, operands: np.ndarray) -> np.ndarray:
        """Return the per-row sums of a numeric or boolean array aligned with ``values``."""
        return self.reduce(np.add, operands)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values with a boolean mask, keeping all rows."""
        return Ragged(self.values[mask], lengths_to_offsets(self.sums(mask)))

    def windows(self, length: int) -> "Ragged":
        """Return the start index in ``values`` of every sliding window of size ``length`` within each row."""
        window_counts = np.maximum(self.lengths - length + 1, 0)
        return Ragged(
            concat_ranges(self.offsets[:-1], window_counts),
            lengths_to_offsets(window_counts),
        )

    def ngrams(self, length: int) -> "Ragged":
        """Hash every n-gram of size ``length`` in each row. The values must be hashes."""
        window_starts = self.windows(length)
        return Ragged(
            sequence_hashes(self.values, window_starts.values, length),
            window_starts.offsets,
        )

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks for hashes duplicated within a row: all but one occurrence, and all occurrences."""
        keys = self.values + self.rows.astype(np.uint64) * GOLDEN_GAMMA
        sort_order = np.argsort(keys)
        duplicate_positions = np.flatnonzero(~change_mask(keys[sort_order]))
        is_redundant = np.zeros(len(keys), bool)
        is_redundant[sort_order[duplicate_positions]] = True
        has_duplicate = is_redundant.copy()
        has_duplicate[sort_order[duplicate_positions - 1]] = True
        return is_redundant, has_duplicate

    def distinct(self) -> "Ragged":
        """Deduplicate the values within each row. The values must be hashes."""
        return self.where(~self.repeats()[0])

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array. Hashes become signed to match Spark, and structured values become structs."""
        if field_names := self.values.dtype.names:
            values = pa.StructArray.from_arrays(
                [to_signed_arrow(self.values[name]) for name in field_names],
                field_names,
            )
        else:
            values = to_signed_arrow(self.values)
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)


def to_signed_arrow(values: np.ndarray) -> pa.Array:
    """Convert values to an Arrow array, reinterpreting unsigned 64-bit hashes as signed."""
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)
