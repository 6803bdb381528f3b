"""Validate the feed's recordings against the expected sampling cadence.

A span summarizes consecutive readings of a recording, and adjacent spans can be merged. Spans are merged
by hour, then by month, then by recording, so no task has to sort an entire recording.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, greatest, lag, lit, when

from wearwatch.functions.dates import truncate_to_hour, truncate_to_month
from wearwatch.functions.numbers import is_finite
from wearwatch.operators.tracks import PackingSpec, cadence_interval

_TIMESTAMP_PACKING = PackingSpec(flags=["unusable"])


def audit_cadence(feed: DataFrame) -> DataFrame:
    """Count duplicates, off-cadence intervals, gaps of two or more intervals and unusable values per recording."""
    hourly_spans = _merge_spans(_build_reading_spans(feed), "hour")
    recordings = _merge_spans(
        _merge_spans(
            hourly_spans.withColumn("month", truncate_to_month("hour")), "month"
        )
    )
    return recordings.select(
        "flight_id",
        "readings",
        (col("received") - col("readings")).alias("copies"),
        "off_steps",
        "gaps",
        floor(col("longest_step").cast("decimal(20,6)") * 1000)
        .cast("bigint")
        .alias("longest_step_ms"),
        "unusable",
        (col("first_ts").cast("date") != col("last_ts").cast("date")).alias(
            "crosses_midnight"
        ),
    )


def _build_reading_spans(feed: DataFrame) -> DataFrame:
    """Build one span per distinct reading. Readings stay packed until after the shuffle by flight and ``hour``."""
    tracks = _TIMESTAMP_PACKING.pack(
        feed.withColumn("unusable", ~is_finite(col("value"))),
        count("*").alias("received"),
        F.min("slot").alias("first_slot"),
    )
    partitioned = tracks.withColumn("hour", truncate_to_hour(col("start"))).repartition(
        "flight_id", "hour"
    )
    return _TIMESTAMP_PACKING.unpack(partitioned).withColumns(
        {
            "readings": lit(1),
            "received": when(col("slot") == col("first_slot"), col("received")),
            "unusable": col("unusable").cast("int"),
            "off_steps": lit(0),
            "gaps": lit(0),
            "longest_step": lit(None),
            "first_ts": col("ts"),
            "last_ts": col("ts"),
        }
    )


def _merge_spans(spans: DataFrame, *period_columns: str) -> DataFrame:
    """Merge spans per recording and period, including the intervals between adjacent spans in the counts."""
    window = Window.partitionBy("flight_id", *period_columns).orderBy("first_ts")
    step = col("step")
    return (
        spans.withColumn("step", col("first_ts") - lag("last_ts").over(window))
        .groupBy("flight_id", *period_columns)
        .agg(
            *(F.sum(name).alias(name) for name in ("readings", "received", "unusable")),
            (F.sum("off_steps") + count_if(step != cadence_interval(1))).alias(
                "off_steps"
            ),
            (F.sum("gaps") + count_if(step >= cadence_interval(2))).alias("gaps"),
            F.max(greatest("longest_step", step)).alias("longest_step"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
