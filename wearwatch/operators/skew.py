"""Skew-resistant joins and running totals that stay parallel when a single key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    floor,
    octet_length,
    row_number,
    spark_partition_id,
    xxhash64,
)

from wearwatch.functions.numbers import null_to_zero
from wearwatch.sources.scratch import checkpoint_rows

SLICE_COLUMN = "_slice"

# Each key is weighted 1, plus 1 per _KEY_BYTES of its string form, so this also caps the broadcast size in bytes.
MAX_BROADCAST_KEYS = 1_000_000
_KEY_BYTES = 64


def splittable_join(
    left_df: DataFrame, right_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can split hot keys across tasks.

    Spark splits a skewed join only if both sides come straight from a shuffle and nothing downstream relies
    on the partitioning. A side that was just aggregated by the join keys breaks the first condition, and a
    later aggregation by them breaks the second. Adding a hash of the keys as an extra join key gives the join
    its own partitioning, which satisfies both.
    """
    key_hash = xxhash64(*keys).alias("_spread")
    return (
        left_df.select("*", key_hash)
        .join(right_df.select("*", key_hash), ["_spread", *keys], how)
        .drop("_spread")
    )


class KeyFilter:
    """Filters rows to the keys in ``keys_df`` with a null-safe semi join.

    ``few`` is true if the keys fit within both `MAX_BROADCAST_KEYS` and ``limit``, in which case they are
    broadcast to filter the scan. Pass ``size`` if the weighted key count is already known.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        size: int | None = None,
        limit: int = MAX_BROADCAST_KEYS,
    ) -> None:
        limit = min(limit, MAX_BROADCAST_KEYS)
        keys = keys_df.toDF(*(f"_wanted_{name}" for name in keys_df.columns))
        if size is None:
            (size,) = keys.agg(self.size(keys.columns)).first()
        if size > limit:
            keys = keys.distinct()
            (size,) = keys.agg(self.size(keys.columns)).first()
        self.few = size <= limit
        # Spark estimates size from the compressed files, and would auto-broadcast millions of keys without the hint.
        self._keys = broadcast(keys) if self.few else keys.hint("merge")
        self._hashes = broadcast(keys.select(xxhash64(*keys.columns).alias("_wanted")))
        self._same_hash = xxhash64(*keys_df.columns) == col("_wanted")
        self._match = [
            col(name).eqNullSafe(col(f"_wanted_{name}")) for name in keys_df.columns
        ]

    @staticmethod
    def size(keys: Sequence[str]) -> Column:
        """Return an aggregate that counts keys weighted by byte length, to compare with the broadcast limit."""
        key_text = concat_ws("", *(col(name).cast("string") for name in keys))
        return null_to_zero(F.sum(1 + floor(octet_length(key_text) / _KEY_BYTES)))

    def exactly(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows with a matching key. The key count affects only the join strategy."""
        return df.join(self._keys, self._match, "semi")

    def passed(self, df: DataFrame) -> DataFrame:
        """Return a superset of the matching rows without a shuffle. Use as a prefilter before an exact join."""
        return df.join(self._hashes, self._same_hash, "semi") if self.few else df


def with_range_slices(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition the rows into slices of similar size and add the partition ID as `SLICE_COLUMN`.

    Range bounds come from a sample, so the result is checkpointed: all readers must see the same slices.
    """
    return checkpoint_rows(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def with_running_totals(
    df: DataFrame,
    group_by: list[str],
    order: Sequence[Column | str],
    measures: list[str],
    after: Sequence[str] = (),
) -> DataFrame:
    """Add ``<measure>_upto``, the inclusive running total, and ``<measure>_total``, the group total.

    The columns in ``after`` get ``<name>_after``, the sum over the following rows. It is accumulated in reverse
    order, since subtracting two sums would lose precision when one value is very large.

    A plain window would sort each group in one task. Here each window covers one slice of a group and is
    offset by the sums of the other slices. Group keys must not be null, and ``order`` must have no ties.
    """
    sliced = with_range_slices(df, *group_by, *order)
    group_window = Window.partitionBy(*group_by)
    earlier_slices = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_slices = group_window.orderBy(desc(SLICE_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = (F.sum(name).alias(name) for name in dict.fromkeys([*measures, *after]))
    offsets = (
        sliced.groupBy(*group_by, SLICE_COLUMN)
        .agg(*sums)
        .select(
            *group_by,
            SLICE_COLUMN,
            *(
                null_to_zero(F.sum(name).over(earlier_slices)).alias(f"{name}_upto")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
            *(
                null_to_zero(F.sum(name).over(later_slices)).alias(f"{name}_after")
                for name in after
            ),
        )
    )
    slice_window = Window.partitionBy(*group_by, SLICE_COLUMN)
    running_window = slice_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    reverse_window = slice_window.orderBy(desc("_place")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_sums = {
        f"{name}_upto": col(f"{name}_upto") + F.sum(name).over(running_window)
        for name in measures
    }
    suffix_sums = {
        f"{name}_after": col(f"{name}_after")
        + null_to_zero(F.sum(name).over(reverse_window))
        for name in after
    }
    ranked = sliced.join(offsets, [*group_by, SLICE_COLUMN]).withColumns(
        {"_place": row_number().over(running_window), **prefix_sums}
    )
    return ranked.withColumns(suffix_sums).drop(SLICE_COLUMN, "_place")
