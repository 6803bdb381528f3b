"""Reliability analysis: event frequency, leading indicators and labelling strategies.

Both sides are aggregated to one row per aircraft-day before joining. This bounds per-aircraft windows by
the date range and avoids a cross join of an aircraft's days and events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    floor,
    inline,
    inline_outer,
    last,
    lead,
    lit,
    log10,
    product,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from wearwatch.domain import AIRCRAFT_DAY, HORIZON_DAYS
from wearwatch.functions.dates import explode_offsets, truncate_to_month
from wearwatch.functions.labels import is_maintenance
from wearwatch.functions.numbers import null_to_zero
from wearwatch.operators.events import count_daily_events, explode_warning_days
from wearwatch.operators.skew import splittable_join
from wearwatch.sources.scratch import checkpoint_rows

SWEPT_HORIZONS = (1, 3, 7, 14, 28)
GROUNDING_KIND = "AircraftOnGround"


def compute_days_to_events(usage: DataFrame, events: DataFrame) -> DataFrame:
    """Return the days until the next event, its kind, and the days since the previous event for each in-service day."""
    service_days = (
        usage.select(*AIRCRAFT_DAY).distinct().withColumn("in_service", lit(True))
    )
    first_event = F.min(struct("interruption_id", "day", "kind")).alias("event")
    timeline = service_days.join(
        events.groupBy(*AIRCRAFT_DAY).agg(first_event), AIRCRAFT_DAY, "full"
    )
    next_event = last("event", ignorenulls=True).over(
        Window.partitionBy("aircraft").orderBy(desc("day"))
    )
    with_adjacent_events = timeline.withColumns(
        {"next": next_event, "last_day": _previous_event_day(col("event.day"))}
    )
    return with_adjacent_events.where("in_service").select(
        *AIRCRAFT_DAY,
        datediff("next.day", "day").alias("days_to_next"),
        col("next.kind").alias("next_kind"),
        datediff("day", "last_day").alias("days_since_last"),
    )


def compute_usage_between_events(
    daily_usage: DataFrame, events: DataFrame
) -> DataFrame:
    """Sum usage (one row per aircraft-day) from each event day, exclusive, to the next, inclusive."""
    timeline = daily_usage.join(count_daily_events(events), AIRCRAFT_DAY, "full")
    event_day = when(col("events") > 0, col("day"))
    intervals = (
        timeline.withColumn("from_day", _previous_event_day(event_day))
        .groupBy("aircraft", "from_day")
        .agg(
            F.max(event_day).alias("to_day"),
            count("fh").alias("logged_days"),
            null_to_zero(F.sum("fh")).alias("flight_hours"),
            null_to_zero(F.sum("fc")).alias("flight_cycles"),
            null_to_zero(F.sum("dm")).alias("delayed_minutes"),
        )
    )
    return intervals.dropna(subset=["from_day", "to_day"])


def compute_interruption_rates(
    unscheduled: DataFrame, daily_usage: DataFrame
) -> DataFrame:
    """Count unscheduled interruptions per subsystem and month, with the rate per 1,000 fleet flight hours."""
    month = truncate_to_month("day").alias("month")
    fleet_hours = daily_usage.groupBy(month).agg(F.sum("fh").alias("fleet_hours"))
    counts = (
        unscheduled.where(col("subsystem").isNotNull())
        .groupBy("subsystem", month)
        .agg(
            count("*").alias("interruptions"),
            count_if(col("kind") == GROUNDING_KIND).alias("grounded"),
            count_distinct("aircraft").alias("aircraft_affected"),
        )
    )
    return counts.join(fleet_hours, "month", "left").select(
        *counts.columns,
        null_to_zero("fleet_hours").alias("fleet_hours"),
        try_divide(col("interruptions") * 1000.0, "fleet_hours").alias(
            "per_1000_hours"
        ),
    )


def estimate_fault_free_survival(unscheduled: DataFrame, usage: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of days to fault recurrence for each subsystem.

    An interval runs from an aircraft's fault day to its next in the same subsystem. The last interval is
    right-censored at the aircraft's last day in service; dropping it would underestimate time to recurrence.
    """
    fault_days = unscheduled.select("subsystem", *AIRCRAFT_DAY).dropna().distinct()
    next_fault_day = lead("day").over(
        Window.partitionBy("subsystem", "aircraft").orderBy("day")
    )
    last_service_days = usage.groupBy("aircraft").agg(F.max("day").alias("last_day"))
    intervals = splittable_join(
        fault_days.withColumn("next_day", next_fault_day),
        last_service_days,
        ["aircraft"],
        "left",
    )
    duration_counts = (
        intervals.withColumn("days", datediff(coalesce("next_day", "last_day"), "day"))
        .where(col("days") > 0)
        .groupBy("subsystem", "days")
        .agg(
            count("next_day").alias("recurrences"),
            count_if(col("next_day").isNull()).alias("censored"),
        )
    )
    subsystem_window = Window.partitionBy("subsystem")
    at_risk = F.sum(col("recurrences") + col("censored")).over(
        subsystem_window.orderBy(desc("days"))
    )
    survival = product(1 - col("recurrences") / col("at_risk")).over(
        subsystem_window.orderBy("days")
    )
    return duration_counts.withColumn("at_risk", at_risk).withColumn(
        "survival", survival
    )


def profile_sensor_around_events(
    means: DataFrame, events: DataFrame, days_before: int = 14, days_after: int = 7
) -> DataFrame:
    """Compute the mean and sample standard deviation of daily sensor means per event kind and day offset.

    Events with the same aircraft, day and kind are aggregated into one weighted row. Spark's numerically
    stable variance is computed per weight, and those few groups are then pooled.
    """
    weighted_events = events.groupBy(*AIRCRAFT_DAY, "kind").agg(
        count("*").alias("weight")
    )
    event_offsets = weighted_events.withColumn(
        "offset_days", explode_offsets(-days_before, days_after)
    )
    group_stats = (
        event_offsets.withColumn("day", date_add("day", "offset_days"))
        .join(means, AIRCRAFT_DAY)
        .groupBy("kind", "offset_days", "weight")
        .agg(
            F.sum("weight").alias("n"),
            avg("sensor_avg").alias("mean"),
            var_pop("sensor_avg").alias("variance"),
        )
    )
    n = col("n")
    mean = col("mean")
    pooling_window = Window.partitionBy("kind", "offset_days")
    centred = group_stats.withColumn(
        "shift",
        mean - F.sum(n * mean).over(pooling_window) / F.sum(n).over(pooling_window),
    )
    sum_of_squares = F.sum(n * (col("variance") + F.pow("shift", 2)))
    return centred.groupBy("kind", "offset_days").agg(
        F.sum(n).alias("pairs"),
        (F.sum(n * mean) / F.sum(n)).alias("mean_value"),
        sqrt(try_divide(sum_of_squares, F.sum(n) - 1)).alias("stddev_value"),
    )


def sweep_horizons(
    aircraft_days: DataFrame,
    events: DataFrame,
    horizons: Sequence[int] = SWEPT_HORIZONS,
) -> DataFrame:
    """Compute class balance, event coverage and matrix size per warning horizon, without building the matrix.

    ``aircraft_days`` holds the feature table's aircraft-days with their ``row_count``.
    """
    timeline = aircraft_days.join(count_daily_events(events), AIRCRAFT_DAY, "full")
    aircraft_window = Window.partitionBy("aircraft").orderBy(unix_date("day"))
    rolling_counts = timeline.withColumns(
        {
            f"events_ahead_{h}": F.sum("events").over(
                aircraft_window.rangeBetween(0, h - 1)
            )
            for h in horizons
        }
        | {
            f"rows_behind_{h}": F.sum("row_count").over(
                aircraft_window.rangeBetween(1 - h, 0)
            )
            for h in horizons
        }
    )

    def summarize_horizon(horizon: int) -> Column:
        row_count, events_ahead, rows_behind = (
            col(c)
            for c in ("row_count", f"events_ahead_{horizon}", f"rows_behind_{horizon}")
        )
        return struct(
            lit(horizon).alias("horizon_days"),
            count(row_count).alias("aircraft_days"),
            count_if((row_count > 0) & (events_ahead > 0)).alias("maintenance_days"),
            null_to_zero(F.sum(when(rows_behind > 0, col("events")))).alias(
                "events_seen"
            ),
            null_to_zero(F.sum(row_count * coalesce(events_ahead, lit(1)))).alias(
                "matrix_rows"
            ),
        )

    return rolling_counts.agg(
        array(*map(summarize_horizon, horizons)).alias("sweep")
    ).select(inline("sweep"))


def compute_balance_by_subsystem(
    aircraft_days: DataFrame, unscheduled: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute the mean sensor level inside and outside each subsystem's fault warning windows.

    Totals outside the windows are derived by subtracting from fleet totals, which avoids a cross join of days and
    subsystems. Subtracting per order of magnitude keeps an extreme outlier from causing catastrophic cancellation.
    """
    magnitude = floor(log10(F.abs("sensor_avg") + 1)).alias("magnitude")
    aircraft_days = checkpoint_rows(
        aircraft_days.select(*AIRCRAFT_DAY, "sensor_avg", magnitude)
    )
    faults = unscheduled.where(col("subsystem").isNotNull())
    warning_days = (
        explode_warning_days(faults, horizon_days)
        .select("subsystem", *AIRCRAFT_DAY)
        .distinct()
    )
    warning_totals = (
        splittable_join(warning_days, aircraft_days, AIRCRAFT_DAY)
        .groupBy("subsystem", "magnitude")
        .agg(count("*").alias("n"), F.sum("sensor_avg").alias("total"))
    )
    fleet_totals = aircraft_days.groupBy("magnitude").agg(
        count("*").alias("fleet_n"), F.sum("sensor_avg").alias("fleet_total")
    )
    subsystems = (
        faults.groupBy("subsystem")
        .agg(count("*").alias("events"))
        .withColumn(
            "fleet",
            fleet_totals.agg(collect_list(struct(*fleet_totals.columns))).scalar(),
        )
        .select("subsystem", "events", inline_outer("fleet"))
    )
    other_n = col("fleet_n") - null_to_zero("n")
    other_total = when(other_n > 0, col("fleet_total") - null_to_zero("total"))
    return (
        subsystems.join(warning_totals, ["subsystem", "magnitude"], "left")
        .groupBy("subsystem", "events")
        .agg(
            null_to_zero(F.sum("n")).alias("maintenance_days"),
            null_to_zero(F.sum(other_n)).alias("other_days"),
            try_divide(F.sum("total"), F.sum("n")).alias("maintenance_mean"),
            try_divide(F.sum(other_total), F.sum(other_n)).alias("other_mean"),
        )
    )


def find_alarm_thresholds(labelled_days: DataFrame) -> DataFrame:
    """Find the sensor threshold above which alarms maximize accuracy per aircraft; ties go to the highest."""
    candidates = labelled_days.select(
        "aircraft", "label", col("sensor_avg").cast("float").alias("alarm_level")
    )
    aircraft_window = Window.partitionBy("aircraft")
    cumulative_window = aircraft_window.orderBy("alarm_level")
    is_positive = is_maintenance()
    true_positives = count_if(is_positive).over(aircraft_window) - count_if(
        is_positive
    ).over(cumulative_window)
    scored_thresholds = candidates.withColumns(
        {
            "correct": true_positives + count_if(~is_positive).over(cumulative_window),
            "alarms": count("*").over(aircraft_window)
            - count("*").over(cumulative_window),
        }
    )
    best_thresholds = scored_thresholds.groupBy("aircraft").agg(
        count("*").alias("days"),
        count_if(is_positive).alias("maintenance_days"),
        F.max(struct("correct", "alarm_level", "alarms")).alias("best"),
    )
    return best_thresholds.select(
        "aircraft",
        "days",
        "maintenance_days",
        "best.alarm_level",
        "best.correct",
        "best.alarms",
    )


def _previous_event_day(event_day: Column) -> Column:
    """Return the aircraft's latest ``event_day`` strictly before each row. Assumes one row per aircraft-day."""
    preceding_window = (
        Window.partitionBy("aircraft")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max(event_day).over(preceding_window)
