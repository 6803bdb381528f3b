"""Transformations for the row-level sensor feed, where readings can be late, out of order or duplicated.

A recording can be arbitrarily long, so no operator here sorts or collects an entire flight in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from wearwatch.domain import AIRCRAFT_DAY
from wearwatch.functions.dates import truncate_to_hour, format_month, truncate_to_month
from wearwatch.functions.numbers import finite_or_null, is_finite, null_to_zero
from wearwatch.operators.tracks import PackingSpec

FLIGHT_KEYS = ["flight_id", *AIRCRAFT_DAY]
BAND_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

_MERGE_BUCKETS = 256
_FLIGHT_TRACK_PACKING = PackingSpec(
    keys=AIRCRAFT_DAY, values=["value"], flags=["final"]
)
_HOURLY_TRACK_PACKING = PackingSpec(keys=["aircraft"], values=["value", "received_at"])


def filter_assigned_readings(feed: DataFrame) -> DataFrame:
    """Return the readings that are assigned to an aircraft and a flight ``day``."""
    assigned = feed.where(col("aircraft").isNotNull() & col("flight_day").isNotNull())
    return assigned.select(
        "flight_id", "ts", "aircraft", col("flight_day").alias("day"), "value"
    )


def build_flight_tracks(readings: DataFrame) -> DataFrame:
    """Pack assigned readings into tracks, nulling unusable values and flagging each flight's ``final`` reading.

    A separate aggregation finds each flight's last timestamp, which is unioned in as a flagged marker row.
    The readings are therefore shuffled once, without skew or sorting, regardless of flight size.
    """
    final_markers = readings.groupBy(*FLIGHT_KEYS).agg(
        F.max("ts").alias("ts"), lit(True).alias("final")
    )
    cleaned = readings.withColumn("value", finite_or_null(col("value")))
    return _FLIGHT_TRACK_PACKING.pack(
        cleaned.unionByName(final_markers, allowMissingColumns=True)
    )


def kept_readings(tracks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the usable, non-final readings from `build_flight_tracks`, including any ``extra_columns``."""
    return (
        _FLIGHT_TRACK_PACKING.unpack(tracks)
        .where(_is_usable_reading())
        .select("flight_id", "ts", *AIRCRAFT_DAY, "value", *extra_columns)
    )


def compute_flight_sums(tracks: DataFrame) -> DataFrame:
    """Count and sum usable readings from `build_flight_tracks` per flight, keeping the final reading separate."""
    is_final, value = col("final"), col("value")
    return (
        _FLIGHT_TRACK_PACKING.unpack(tracks)
        .groupBy(*FLIGHT_KEYS)
        .agg(
            count_if(_is_usable_reading()).alias("readings"),
            null_to_zero(F.sum(when(_is_usable_reading(), value))).alias("value_sum"),
            F.max(when(is_final, col("ts"))).alias("last_ts"),
            F.max(when(is_final, value)).alias("last_value"),
        )
    )


def merge_flight_sums(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge `compute_flight_sums` results for disjoint readings. The earlier of two final readings is now counted."""
    superseded_value = when(count("last_ts") > 1, min_by("last_value", "last_ts"))
    return (
        existing.unionByName(incoming)
        .groupBy(*FLIGHT_KEYS)
        .agg(
            (F.sum("readings") + superseded_value.isNotNull().cast("int")).alias(
                "readings"
            ),
            (F.sum("value_sum") + null_to_zero(superseded_value)).alias("value_sum"),
            F.max("last_ts").alias("last_ts"),
            max_by("last_value", "last_ts").alias("last_value"),
        )
    )


def build_hourly_tracks(feed: DataFrame, late_after_hours: int) -> DataFrame:
    """Pack finite readings with a non-null aircraft into tracks. Only late readings keep their ``received_at``."""
    usable = feed.where(col("aircraft").isNotNull() & is_finite(col("value")))
    is_late = col("received_at") > col("ts") + make_dt_interval(
        hours=lit(late_after_hours)
    )
    return _HOURLY_TRACK_PACKING.pack(
        usable.withColumn("received_at", when(is_late, col("received_at")))
    )


def get_late_readings(tracks: DataFrame) -> DataFrame:
    """Return the late readings from `build_hourly_tracks`."""
    return _HOURLY_TRACK_PACKING.unpack(tracks).dropna(subset="received_at")


def add_to_hourly_sums(existing: DataFrame, tracks: DataFrame) -> DataFrame:
    """Merge `build_hourly_tracks` output into the sums per aircraft and clock hour. Late readings are only counted."""
    is_late = col("received_at").isNotNull()
    incoming = _HOURLY_TRACK_PACKING.unpack(tracks).select(
        "aircraft",
        truncate_to_hour(col("start")).alias("hour_start"),
        (~is_late).cast("int").alias("readings"),
        is_late.cast("int").alias("late_readings"),
        *(
            when(~is_late, col("value")).alias(name)
            for name in ("value_sum", "value_max")
        ),
    )
    return (
        incoming.unionByName(existing)
        .groupBy("aircraft", "hour_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("readings", "late_readings", "value_sum")
            ),
            F.max("value_max").alias("value_max"),
        )
    )


def compute_daily_sums(usable_readings: DataFrame) -> DataFrame:
    """Count and sum the usable readings per aircraft and flight day."""
    return usable_readings.groupBy(*AIRCRAFT_DAY).agg(
        count("*").alias("readings"), F.sum("value").alias("value_sum")
    )


def compute_pooled_daily_means(
    flight_means: DataFrame, usable_readings: DataFrame
) -> DataFrame:
    """Compute daily means across the flight files and the feed, weighting every reading equally."""
    from_files = flight_means.select(
        *AIRCRAFT_DAY, "value_sum", col("readings").alias("file_readings")
    )
    from_feed = usable_readings.select(
        *AIRCRAFT_DAY, col("value").alias("value_sum"), lit(1).alias("feed_readings")
    )
    file_readings = null_to_zero(F.sum("file_readings"))
    feed_readings = null_to_zero(F.sum("feed_readings"))
    return (
        from_files.unionByName(from_feed, allowMissingColumns=True)
        .groupBy(*AIRCRAFT_DAY)
        .agg(
            file_readings.alias("file_readings"),
            feed_readings.alias("feed_readings"),
            (F.sum("value_sum") / (file_readings + feed_readings)).alias("sensor_avg"),
        )
    )


def compute_weekly_trend(usable_readings: DataFrame) -> DataFrame:
    """Compare each daily mean with the aircraft's previous seven calendar days, using a window over daily sums."""
    prior_week = (
        Window.partitionBy("aircraft").orderBy(unix_date("day")).rangeBetween(-7, -1)
    )
    daily_stats = compute_daily_sums(usable_readings).select(
        *AIRCRAFT_DAY,
        "readings",
        (col("value_sum") / col("readings")).alias("sensor_avg"),
        null_to_zero(F.sum("readings").over(prior_week)).alias("week_readings"),
        (
            F.sum("value_sum").over(prior_week) / F.sum("readings").over(prior_week)
        ).alias("week_avg"),
    )
    return daily_stats.withColumn("ratio", try_divide("sensor_avg", "week_avg"))


def compute_operating_bands(
    usable_readings: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute each aircraft's exact value range and approximate quantiles with a rank error of 1 / ``accuracy``."""
    stats = usable_readings.groupBy("aircraft").agg(
        count("*").alias("readings"),
        F.min("value").alias("value_min"),
        percentile_approx("value", list(BAND_QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
        F.max("value").alias("value_max"),
    )
    quantiles = (
        col("quantiles")[index].alias(name) for index, name in enumerate(BAND_QUANTILES)
    )
    return stats.select("aircraft", "readings", "value_min", *quantiles, "value_max")


def estimate_distinct_counts(readings: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct aircraft, flights and aircraft-days in assigned readings, per month and overall.

    A theta sketch keeps the ``2 ** sketch_bits`` smallest hashes, so duplicates and row order do not affect the
    estimate. The default is exact up to 16,384 values and has a standard error of 0.8% beyond that. Every scan
    task emits one sketch per month, so sketches are first merged in buckets to avoid a single-task bottleneck.
    The ``all`` row is returned even for an empty feed.
    """
    distinct_keys = {
        "aircraft_count": ["aircraft"],
        "flights": ["flight_id"],
        "aircraft_days": AIRCRAFT_DAY,
    }
    bucketed = readings.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
    monthly_sketches = bucketed.groupBy(
        truncate_to_month("day").alias("month"), "lane"
    ).agg(
        count("*").alias("feed_rows"),
        *(
            theta_sketch_agg(xxhash64(*keys), sketch_bits).alias(name)
            for name, keys in distinct_keys.items()
        ),
    )
    zero_total = readings.sparkSession.range(0, 1, 1, 1).select(
        lit("all").alias("period"), lit(0).alias("feed_rows")
    )
    return (
        monthly_sketches.withColumn(
            "period", explode(array(format_month("month"), lit("all")))
        )
        .unionByName(zero_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            *(
                theta_sketch_estimate(theta_union_agg(name, sketch_bits)).alias(name)
                for name in distinct_keys
            ),
        )
    )


def _is_usable_reading() -> Column:
    return ~col("final") & col("value").isNotNull()
