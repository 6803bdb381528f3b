"""Validate and deduplicate the warehouse's daily utilization facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from wearwatch.domain import AIRCRAFT_DAY, UTILIZATION_COLUMNS
from wearwatch.functions.numbers import is_finite

# Maps warehouse column names to internal names.
_COLUMN_MAPPING = {
    "aircraftid": "aircraft",
    "timeid": "day",
    "flighthours": "fh",
    "flightcycles": "fc",
    "delayedminutes": "dm",
}


def get_valid_rows(facts: DataFrame) -> DataFrame:
    """Return rows with both keys and three finite measures, with delays truncated to whole minutes.

    Other columns pass through. Duplicates and restated days are kept, and registrations are neither trimmed
    nor case-normalized.
    """
    valid_df = facts.dropna(subset=list(_COLUMN_MAPPING)).where(
        is_finite(col("flighthours"))
    )
    return valid_df.withColumnsRenamed(_COLUMN_MAPPING).withColumn(
        "dm", col("dm").cast("int")
    )


def rejected(facts: DataFrame) -> DataFrame:
    """Return the rows that `get_valid_rows` drops, unchanged, with a rejection reason."""
    return facts.withColumn("reason", _rejection_reason()).where(
        col("reason").isNotNull()
    )


def latest(usage: DataFrame) -> DataFrame:
    """Return the most recently loaded valid row per aircraft and day, breaking ties by the largest measures."""
    latest_record = F.max(struct("loaded_at", *UTILIZATION_COLUMNS)).alias("winner")
    latest_df = usage.groupBy(*AIRCRAFT_DAY).agg(latest_record)
    return latest_df.select(
        *AIRCRAFT_DAY,
        *(f"winner.{name}" for name in [*UTILIZATION_COLUMNS, "loaded_at"]),
    )


def _rejection_reason() -> Column:
    null_errors = (
        when(col(name).isNull(), f"missing_{name}") for name in _COLUMN_MAPPING
    )
    return coalesce(
        *null_errors, when(~is_finite(col("flighthours")), "flighthours_not_finite")
    )
