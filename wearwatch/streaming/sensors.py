"""Incrementally update sensor statistics from incoming flight files and the live feed."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide
from pyspark.sql.streaming import StreamingQuery

from wearwatch.functions.dates import truncate_to_hour
from wearwatch.jobs import merges
from wearwatch.operators import feed, sensor_files
from wearwatch.operators.feed import FLIGHT_KEYS
from wearwatch.operators.tracks import TRACK_KEYS, drop_seen_readings
from wearwatch.session import in_parallel
from wearwatch.sources.scratch import cached
from wearwatch.sources.store import Lookup, Store, StoredTable
from wearwatch.sources.tables import SENSOR_FEED, SENSOR_FILES
from wearwatch.sources.walk import FileTree
from wearwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig, merge_stream

LATE_AFTER_HOURS = 2

SEEN_TRACKS = StoredTable(
    "seen_tracks",
    "flight_id bigint, start timestamp_ntz, present int",
    dated_by="start",
)
FLIGHT_SUMS = StoredTable(
    "flight_sums",
    "flight_id bigint, aircraft string, day date, readings bigint, value_sum double, "
    "last_ts timestamp_ntz, last_value double",
    keys=FLIGHT_KEYS,
)
HOURLY_SUMS = StoredTable(
    "hourly_sums",
    "aircraft string, hour_start timestamp_ntz, readings bigint, late_readings bigint, "
    "value_sum double, value_max double",
    dated_by="hour_start",
    keys=["aircraft", "hour_start"],
)
LATE_READINGS = StoredTable(
    "late_readings",
    "flight_id bigint, ts timestamp_ntz, aircraft string, value double, received_at timestamp_ntz",
    dated_by="received_at",
)


def start_daily_means(
    store: Store,
    source: str | FileTree,
    pace: TriggerConfig = AVAILABLE_NOW,
    drop_tail: bool = True,
) -> StreamingQuery:
    """Merge incoming flight files into the stored daily means, regardless of how late they arrive."""
    files_df = sensor_files.parse_file_names(
        SENSOR_FILES.stream(store.spark, source, **pace.read_options)
    )
    store = store.opened_for("daily means", drop_tail=drop_tail)
    return merge_stream(
        sensor_files.inspect_files(files_df, drop_tail), store, merges.merge_files, pace
    )


def daily_means(store: Store) -> DataFrame:
    """Return the daily means from the latest commit of `start_daily_means`."""
    return merges.read_daily_means(store.latest()).drop("inserted_in", "updated_in")


def start_flight_means(
    store: Store, source: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain a running mean per flight, excluding its latest reading until a later one arrives."""
    readings_df = feed.filter_assigned_readings(
        SENSOR_FEED.stream(store.spark, source, **pace.read_options)
    )
    return merge_stream(
        readings_df,
        store.opened_for("flight means"),
        _merge_flight_sums,
        pace,
        cache=False,
    )


def flight_means(store: Store) -> DataFrame:
    """Return the per-flight means from the latest commit of `start_flight_means`."""
    flight_sums_df = store.latest().read(FLIGHT_SUMS).where(col("readings") > 0)
    mean = col("value_sum") / col("readings")
    return flight_sums_df.select(
        *FLIGHT_KEYS, "readings", mean.alias("value_mean"), "last_ts"
    )


def start_hourly_stats(
    store: Store,
    source: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    late_after_hours: int = LATE_AFTER_HOURS,
) -> StreamingQuery:
    """Maintain hourly sensor statistics per aircraft, counting late readings and routing them to a separate table.

    Lateness depends only on a reading's event time and arrival time, so processing order does not affect the result.
    """

    def merge_batch(state: Store, batch: DataFrame) -> None:
        _merge_hourly_sums(state, feed.build_hourly_tracks(batch, late_after_hours))

    readings_df = SENSOR_FEED.stream(
        store.spark, source, "received_at", **pace.read_options
    ).drop("flight_day")
    store = store.opened_for("hourly stats", late_after_hours=late_after_hours)
    return merge_stream(readings_df, store, merge_batch, pace, cache=False)


def hourly_stats(store: Store) -> DataFrame:
    """Return the hourly statistics from the latest commit of `start_hourly_stats`."""
    mean = try_divide("value_sum", "readings").alias("value_mean")
    hourly_sums_df = store.latest().read(HOURLY_SUMS)
    return hourly_sums_df.select(
        "aircraft", "hour_start", "readings", "late_readings", mean, "value_max"
    )


@contextmanager
def _deduplicate_tracks(store: Store, tracks: DataFrame) -> Iterator[DataFrame]:
    """Yield a cached DataFrame of the batch's tracks, excluding readings seen in earlier batches."""
    with cached(tracks):
        seen_df = Lookup(store, tracks, TRACK_KEYS, "start").candidates(SEEN_TRACKS)
        with cached(drop_seen_readings(tracks, seen_df)) as deduped_df:
            yield deduped_df


def _merge_flight_sums(store: Store, batch: DataFrame) -> None:
    """Deduplicate and aggregate the batch's readings, then merge them into the stored per-flight sums."""
    with _deduplicate_tracks(store, feed.build_flight_tracks(batch)) as deduped_df:
        lookup = Lookup(store, deduped_df, FLIGHT_KEYS)
        if not lookup.is_empty:
            flight_sums_df = feed.merge_flight_sums(
                lookup.read(FLIGHT_SUMS), feed.compute_flight_sums(deduped_df)
            )
            in_parallel(
                store.spark,
                lambda: store.upsert(FLIGHT_SUMS, flight_sums_df),
                lambda: store.append(SEEN_TRACKS, deduped_df),
            )


def _merge_hourly_sums(store: Store, tracks: DataFrame) -> None:
    """Merge deduplicated readings into the stored hourly sums, and append late ones to `LATE_READINGS`."""
    with _deduplicate_tracks(store, tracks) as deduped_df:
        lookup = Lookup(
            store,
            deduped_df.withColumn("hour_start", truncate_to_hour(col("start"))),
            HOURLY_SUMS.keys,
            "start",
        )
        if not lookup.is_empty:
            hourly_sums_df = feed.add_to_hourly_sums(
                lookup.read(HOURLY_SUMS), deduped_df
            )
            in_parallel(
                store.spark,
                lambda: store.upsert(HOURLY_SUMS, hourly_sums_df),
                lambda: store.append(SEEN_TRACKS, deduped_df),
                lambda: store.append(LATE_READINGS, feed.get_late_readings(deduped_df)),
            )
