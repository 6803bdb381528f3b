"""Streaming queries that process all available input and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.plans.folder import DataFolder
from wearwatch.sources.scratch import new_scratch_location
from wearwatch.sources.store import Store
from wearwatch.sources.tables import REQUESTS, SENSOR_FEED, SENSOR_FILES, FleetSources
from wearwatch.streaming import alerts, labels, requests, sensors


def stream_sensor_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily sensor means incrementally as flight files arrive."""
    store = Store(spark, new_scratch_location(spark, "daily-means"))
    sensors.start_daily_means(
        store, SENSOR_FILES.located_in(data_dir)
    ).awaitTermination()
    return sensors.daily_means(store)


def stream_flight_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running mean per flight from the live feed, excluding each flight's latest reading."""
    store = Store(spark, new_scratch_location(spark, "flight-means"))
    sensors.start_flight_means(
        store, SENSOR_FEED.located_in(data_dir)
    ).awaitTermination()
    return sensors.flight_means(store)


def stream_hourly_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly sensor statistics per aircraft from the live feed, counting late readings separately."""
    store = Store(spark, new_scratch_location(spark, "hourly-stats"))
    sensors.start_hourly_stats(
        store, SENSOR_FEED.located_in(data_dir)
    ).awaitTermination()
    return sensors.hourly_stats(store)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each scoring request exactly once as it arrives."""
    data = DataFolder(spark, data_dir)
    store = Store(spark, new_scratch_location(spark, "answers"))
    requests.start_request_scoring(
        store, REQUESTS.located_in(data_dir), data.sources, data.models
    ).awaitTermination()
    return requests.answers(store).drop("model_id", "trained_until")


def stream_fleet_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maintenance alerts still active after processing all sensor files and utilization rows."""
    data = DataFolder(spark, data_dir)
    store = Store(spark, new_scratch_location(spark, "alerts"))
    alerts.start_alerts(store, data.sources, data.models).awaitTermination()
    return alerts.standing_alerts(store)


def stream_label_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update aircraft-day labels incrementally as utilization rows and event reports arrive."""
    store = Store(spark, new_scratch_location(spark, "labels"))
    labels.start_day_labels(store, FleetSources.in_folder(data_dir)).awaitTermination()
    return labels.day_labels(store)
