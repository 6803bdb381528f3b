"""Data quality checks for invalid and late-arriving inputs and their impact on the training matrix.

Operators that compare several sources take a mapping from the reported source name to its DataFrame.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    datediff,
    lit,
    median,
    regexp_replace,
    upper,
    when,
)

from wearwatch.domain import AIRCRAFT_DAY, DEFAULT_RULE, UTILIZATION_COLUMNS, LabelRule
from wearwatch.models.tree import Tree
from wearwatch.operators.events import get_maintenance_events
from wearwatch.operators.matrix import deduplicate_usage, build_feature_rows
from wearwatch.operators.skew import splittable_join
from wearwatch.sources.scratch import checkpoint_rows


def count_rejections(rejected: Mapping[str, DataFrame]) -> DataFrame:
    """Count rejected rows, files or lines per source and ``reason``."""
    return (
        _union_sources(rejected, "reason")
        .groupBy("source", "reason")
        .agg(count("*").alias("rejected"))
    )


def compute_arrival_lags(arrivals: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each source's cumulative share of arrivals by lag, in days from ``day`` to ``arrived_at``."""
    lag_days = datediff(col("arrived_at").cast("date"), "day").alias("lag_days")
    dated_arrivals = _union_sources(arrivals, "day", "arrived_at").dropna()
    counts = dated_arrivals.groupBy("source", lag_days).agg(
        count("*").alias("arrivals")
    )
    source_window = Window.partitionBy("source")
    cumulative_share = F.sum("arrivals").over(
        source_window.orderBy("lag_days")
    ) / F.sum("arrivals").over(source_window)
    return counts.withColumn("share_arrived", cumulative_share)


def find_misspelt_registrations(
    sources: Mapping[str, DataFrame], files: DataFrame
) -> DataFrame:
    """Find ``aircraft`` values that differ from a file name's registration only in case, whitespace or punctuation.

    Both sides are normalized to uppercase letters and digits for comparison. The training matrix joins on the exact
    registration, so it excludes these rows until the source is corrected.
    """
    spellings = (
        _union_sources(sources, "aircraft")
        .groupBy("source", "aircraft")
        .agg(count("*").alias("row_count"))
    )
    registrations = files.select(col("aircraft").alias("meant")).distinct()
    near_matches = spellings.join(
        registrations,
        _normalize_registration("aircraft") == _normalize_registration("meant"),
    ).where(col("meant") != col("aircraft"))
    return near_matches.select("source", "aircraft", "meant", "row_count")


def find_duplicate_incidents(
    interruption_log: DataFrame, rule: LabelRule = DEFAULT_RULE
) -> DataFrame:
    """Find maintenance events with the same aircraft, start time and kind that were logged under multiple IDs.

    Each duplicate repeats a week of Maintenance rows in the training matrix.
    """
    events = get_maintenance_events(
        interruption_log.withColumn("started_at", col("starttime")), rule
    )
    incidents = events.groupBy("aircraft", "started_at", "kind").agg(
        count("*").alias("entries"),
        F.min("interruption_id").alias("first_id"),
        F.max("interruption_id").alias("last_id"),
    )
    return incidents.where(col("entries") > 1)


def find_restatements(usage: DataFrame, means: DataFrame, tree: Tree) -> DataFrame:
    """Find aircraft-days with multiple versions in the warehouse and flag whether their predictions differ.

    ``changes_prediction`` is null for a day without sensor data.
    """
    alarm = when(col("sensor_avg").isNotNull(), tree.alarm())
    versions = build_feature_rows(deduplicate_usage(usage), means, "left").withColumn(
        "alarm", alarm
    )
    daily_stats = versions.groupBy(*AIRCRAFT_DAY).agg(
        count("*").alias("versions"),
        *(
            agg_fn(name).alias(f"{name}_{suffix}")
            for name in UTILIZATION_COLUMNS
            for suffix, agg_fn in (("min", F.min), ("max", F.max))
        ),
        (bool_or("alarm") != bool_and("alarm")).alias("changes_prediction"),
    )
    return daily_stats.where(col("versions") > 1)


def find_outlier_flights(flights: DataFrame, factor: float = 2.5) -> DataFrame:
    """Find flights whose mean is more than ``factor`` times above or below their aircraft's baseline.

    The baseline is the median of the aircraft's daily means. It is robust to a faulty recorder, and the
    number of values it aggregates is bounded by the date range.
    """
    flights = checkpoint_rows(flights)
    daily_means = flights.groupBy(*AIRCRAFT_DAY).agg(
        (F.sum("value_sum") / F.sum("readings")).alias("sensor_avg")
    )
    baselines = daily_means.groupBy("aircraft").agg(
        median("sensor_avg").alias("usual_level")
    )
    mean = col("value_mean")
    baseline = col("usual_level")
    fault = when(mean * factor < baseline, "too_low").when(
        mean > baseline * factor, "too_high"
    )
    flagged = splittable_join(flights, baselines, ["aircraft"]).withColumn(
        "fault", fault
    )
    return flagged.dropna(subset="fault").select(
        "path", *AIRCRAFT_DAY, "value_mean", "usual_level", "fault"
    )


def _normalize_registration(col_name: str) -> Column:
    return upper(regexp_replace(col_name, r"[^\p{L}\p{N}]", ""))


def _union_sources(sources: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    tagged_sources = (
        df.select(lit(name).alias("source"), *columns) for name, df in sources.items()
    )
    return reduce(lambda left, right: left.unionByName(right), tagged_sources)
