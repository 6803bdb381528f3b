"""Build the feature table and the labelled matrix from utilization, daily sensor means and events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
)

from wearwatch.domain import (
    AIRCRAFT_DAY,
    FEATURES,
    HORIZON_DAYS,
    TEST_FRACTION,
    UTILIZATION_COLUMNS,
)
from wearwatch.functions.dates import truncate_to_month
from wearwatch.functions.labels import to_label
from wearwatch.operators.events import label_window, with_label
from wearwatch.operators.skew import splittable_join

_REPEATS_PER_CHUNK = 16


def build_feature_rows(
    usage: DataFrame, means: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join utilization to the sensor means on aircraft and day. Used by both training and scoring."""
    return splittable_join(
        usage.select(*AIRCRAFT_DAY, *UTILIZATION_COLUMNS),
        means.select(*AIRCRAFT_DAY, "sensor_avg"),
        AIRCRAFT_DAY,
        how,
    )


def deduplicate_usage(usage: DataFrame) -> DataFrame:
    """Drop duplicate utilization rows. A day restated with different values keeps one row per version."""
    return usage.select(*AIRCRAFT_DAY, *UTILIZATION_COLUMNS).distinct()


def feature_days(usage: DataFrame, means: DataFrame) -> DataFrame:
    """Return the ``row_count`` and ``sensor_avg`` of each aircraft-day in the feature table."""
    daily_counts = usage.groupBy(*AIRCRAFT_DAY).agg(count("*").alias("row_count"))
    return daily_counts.join(means.select(*AIRCRAFT_DAY, "sensor_avg"), AIRCRAFT_DAY)


def build_labelled_matrix(
    usage: DataFrame,
    means: DataFrame,
    events: DataFrame,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Emit each feature row as Maintenance once per event in its horizon, or once as NoMaintenance if there is none.

    Events are counted per day, and each daily mean is replicated by that count before the join with utilization.
    Large counts are first split into chunks, so no single task generates every duplicate of a hot key. The final
    join is an inner join, so Spark can split skewed partitions on either side.
    """
    days = means.select(*AIRCRAFT_DAY, "sensor_avg").join(
        label_window(events, horizon_days), AIRCRAFT_DAY, "left"
    )
    repeats = coalesce("events", lit(1))
    chunks = days.select(
        "*",
        explode(sequence(lit(0), repeats - 1, lit(_REPEATS_PER_CHUNK))).alias("made"),
    )
    chunk_size = least(repeats - col("made"), lit(_REPEATS_PER_CHUNK)).cast("int")
    label = explode(array_repeat(to_label(col("events") > 0), chunk_size)).alias(
        "label"
    )
    replicated = chunks.repartition(*AIRCRAFT_DAY, "made").select(
        *AIRCRAFT_DAY, "sensor_avg", label
    )
    return splittable_join(
        usage.select(*AIRCRAFT_DAY, *UTILIZATION_COLUMNS), replicated, AIRCRAFT_DAY
    )


def build_distinct_matrix(
    usage: DataFrame, means: DataFrame, warning_days: DataFrame
) -> DataFrame:
    """Return the distinct rows of `build_labelled_matrix` without materializing the duplicates."""
    labelled_days = with_label(means.select(*AIRCRAFT_DAY, "sensor_avg"), warning_days)
    return splittable_join(
        deduplicate_usage(usage), labelled_days, AIRCRAFT_DAY
    ).select(*AIRCRAFT_DAY, *FEATURES, "label")


def estimate_split_leakage(
    usage: DataFrame,
    means: DataFrame,
    warning_days: DataFrame,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Estimate, per label, the fraction of a random split's test rows that have a duplicate in the training set.

    Duplicates in `build_labelled_matrix` are counted rather than materialized. A test row has no duplicate in
    the training set only if all its duplicates are also assigned to the test set.
    """
    versions = usage.groupBy(*AIRCRAFT_DAY, *UTILIZATION_COLUMNS).agg(
        count("*").alias("repeats")
    )
    days = means.select(*AIRCRAFT_DAY).join(warning_days, AIRCRAFT_DAY, "left")
    row_count = col("repeats") * coalesce("events", lit(1))
    expected_leaked = row_count * (1 - F.pow(test_fraction, row_count - 1))
    return (
        splittable_join(versions, days, AIRCRAFT_DAY)
        .groupBy(to_label(col("events") > 0).alias("label"))
        .agg(
            F.sum(row_count).alias("matrix_rows"),
            count("*").alias("distinct_rows"),
            (F.sum(expected_leaked) / F.sum(row_count)).alias("leaked_share"),
        )
    )


def compute_source_coverage(
    usage: DataFrame, means: DataFrame, warning_days: DataFrame
) -> DataFrame:
    """Count, per aircraft and month, the days included in the matrix and those dropped due to a missing source."""
    usage_days = usage.groupBy(*AIRCRAFT_DAY).agg((F.max("fc") > 0).alias("flew"))
    sensor_days = means.select(*AIRCRAFT_DAY, lit(True).alias("recorded"))
    days = usage_days.join(sensor_days, AIRCRAFT_DAY, "full").join(
        warning_days, AIRCRAFT_DAY, "left"
    )
    has_flights = col("flew")
    no_usage = col("flew").isNull()
    no_sensor = col("recorded").isNull()
    conditions = {
        "both_days": ~no_usage & ~no_sensor,
        "sensor_only_days": no_usage,
        "unrecorded_days": no_sensor & has_flights,
        "idle_days": no_sensor & ~has_flights,
        "lost_maintenance_days": (no_usage | no_sensor) & col("events").isNotNull(),
    }
    return days.groupBy("aircraft", truncate_to_month("day").alias("month")).agg(
        *(
            count_if(condition).cast("int").alias(name)
            for name, condition in conditions.items()
        )
    )
