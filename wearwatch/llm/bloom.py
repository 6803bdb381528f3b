"""A size-bounded Bloom filter that drops most unmatched rows before a join's shuffle.

The filter has no false negatives and is always followed by an exact join, so its size affects the cost of a job
but never the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, expr, shiftrightunsigned, xxhash64

MAX_SLOTS = 1 << 23
KEYS_PER_SLOT = 2

# Each key sets three bits in one 64-bit slot. Its low 18 bits select the bit positions, and the rest select the slot.
_BIT_SHIFTS = (0, 6, 12)
_SLOT_SHIFT = 18


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of at most ``MAX_SLOTS`` slots (64 MB), broadcast to the executors."""

    slots: Broadcast

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the unsigned hashes that may be in the filter. Intended for use inside tasks."""
        slots = self.slots.value
        slot = slots[(hashes >> _SLOT_SHIFT) % len(slots)]
        matches = np.ones(len(hashes), np.uint64)
        for shift in _BIT_SHIFTS:
            matches &= slot >> (hashes >> shift & 63)
        return matches.astype(bool)


def build_bloom_filter(hashes: DataFrame) -> BloomFilter:
    """Build a Bloom filter from a single column of 64-bit hashes. Scans the input twice."""
    hashes = hashes.toDF("key")
    n_slots = min(hashes.count() // KEYS_PER_SLOT + 1024, MAX_SLOTS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    by_slot = hashes.groupBy(
        (shiftrightunsigned("key", _SLOT_SHIFT) % n_slots).alias("slot")
    )
    slot_bits = by_slot.agg(bit_or(expr(bitmask_sql)).alias("bits")).toArrow()
    slots = np.zeros(n_slots, np.uint64)
    slots[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy().view(np.uint64)
    return BloomFilter(hashes.sparkSession.sparkContext.broadcast(slots))


def might_contain(keys: DataFrame, name: str) -> Column:
    """Return a predicate matching every row whose ``name`` value occurs in ``keys``, plus a few false positives.

    The column must have the same type on both sides.
    """
    bloom_filter = build_bloom_filter(keys.select(xxhash64(name)))

    def probe(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.may_hold(hashes.to_numpy().view(np.uint64)))

    # Marked nondeterministic only to stop the optimizer from moving a downstream join ahead of the filter.
    return arrow_udf(probe, "boolean").asNondeterministic()(xxhash64(name))
