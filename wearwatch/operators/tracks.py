"""The packed format used to deduplicate, shuffle and store feed readings.

A track holds the readings of one recording and clock hour that are a whole number of cadence steps apart. Its
``start`` is the first such timestamp of the hour, and each reading's ``slot`` is its offset from there in steps.

A regular recording fills its tracks, so it is shuffled as far fewer rows and without per-reading timestamps.
An irregular one just produces more tracks. Duplicates collapse into the same slot before the shuffle, and a
track never exceeds `SLOTS_PER_TRACK` readings, regardless of the recording's length or sampling rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    bitwise_not,
    col,
    expr,
    lit,
    make_dt_interval,
    minute,
    when,
)

from wearwatch.domain import CADENCE_MINUTES
from wearwatch.functions.dates import explode_offsets
from wearwatch.functions.numbers import null_to_zero

TRACK_KEYS = ["flight_id", "start"]
SLOTS_PER_TRACK = 60 // CADENCE_MINUTES


@dataclass(frozen=True)
class PackingSpec:
    """The columns to pack into a track in addition to ``flight_id`` and ``ts``.

    ``keys`` are stored once per track, ``values`` as an array indexed by slot, and ``flags`` as one bit per slot.
    The ``present`` bitmask marks the slots that have a reading.
    """

    keys: Sequence[str] = ()
    values: Sequence[str] = ()
    flags: Sequence[str] = ()

    def pack(self, readings: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Pack readings into one row per track, with any ``extra_aggs``. A flag is set if any duplicate has it."""
        slot = col("slot")
        bit = expr("shiftleft(1, slot)")

        def build_slot_array(name: str) -> Column:
            return array(
                *(
                    F.max(when(slot == index, col(name)))
                    for index in range(SLOTS_PER_TRACK)
                )
            ).alias(name)

        return (
            readings.withColumn("slot", (minute("ts") / CADENCE_MINUTES).cast("int"))
            .withColumn("start", col("ts") - cadence_interval(slot))
            .groupBy(*TRACK_KEYS, *self.keys)
            .agg(
                bit_or(bit).alias("present"),
                *map(build_slot_array, self.values),
                *(
                    bit_or(when(col(name), bit).otherwise(0)).alias(name)
                    for name in self.flags
                ),
                *extra_aggs,
            )
        )

    def unpack(self, tracks: DataFrame) -> DataFrame:
        """Explode tracks into one row per occupied slot, with its ``ts``, values and flags."""
        slot = col("slot")
        slots = tracks.withColumn(
            "slot", explode_offsets(0, SLOTS_PER_TRACK - 1)
        ).where(bit_get("present", slot) == 1)
        return slots.withColumns(
            {"ts": col("start") + cadence_interval(slot)}
            | {name: col(name)[slot] for name in self.values}
            | {name: bit_get(name, slot) == 1 for name in self.flags}
        )


def drop_seen_readings(tracks: DataFrame, seen_tracks: DataFrame) -> DataFrame:
    """Drop the readings already present in ``seen_tracks``, which may have several rows per track."""
    seen_masks = seen_tracks.groupBy(*TRACK_KEYS).agg(bit_or("present").alias("seen"))
    unseen = col("present").bitwiseAND(bitwise_not(null_to_zero("seen")))
    return (
        tracks.join(seen_masks, TRACK_KEYS, "left")
        .withColumn("present", unseen)
        .where("present <> 0")
        .drop("seen")
    )


def cadence_interval(steps: Column | int) -> Column:
    """Convert a number of cadence steps to an interval."""
    return make_dt_interval(mins=lit(steps * CADENCE_MINUTES))
