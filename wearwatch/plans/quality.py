"""Queries that check input data quality and timeliness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.domain import AIRCRAFT_DAY
from wearwatch.operators import (
    events,
    quality,
    sensor_files,
    training_rows,
    utilization,
)
from wearwatch.plans.folder import DataFolder
from wearwatch.sources.tables import INTERRUPTIONS, UTILIZATION


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records rejected during the matrix build and training, by source and reason."""
    data = DataFolder(spark, data_dir)
    return quality.count_rejections(
        {
            "sensor_files": sensor_files.get_rejected_records(
                sensor_files.inspect_files(data.files())
            ),
            "utilization": utilization.rejected(data.read(UTILIZATION)),
            "events": events.get_rejected_events(data.read(INTERRUPTIONS)),
            "archived_matrix": training_rows.get_rejected_rows(data.archived_rows()),
        }
    )


def arrival_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival lags in days for the inputs and Maintenance labels, to help schedule retraining."""
    data = DataFolder(spark, data_dir)
    event_arrivals = data.events("reported_at").withColumnRenamed(
        "reported_at", "arrived_at"
    )
    labels = (
        events.explode_warning_days(event_arrivals)
        .groupBy(*AIRCRAFT_DAY)
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    return quality.compute_arrival_lags(
        {
            "sensor_files": data.files().withColumnRenamed("modified_at", "arrived_at"),
            "utilization": data.usage("loaded_at").withColumnRenamed(
                "loaded_at", "arrived_at"
            ),
            "events": event_arrivals,
            "labels": labels,
        }
    )


def misspelt_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelt registrations that fail to join to the sensor files, with their canonical form."""
    data = DataFolder(spark, data_dir)
    dfs_by_source = {
        "utilization": data.usage(),
        "events": data.events(),
        "requests": data.requests(),
        "feed": data.booked_readings(),
    }
    return quality.find_misspelt_registrations(dfs_by_source, data.files())


def duplicate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find maintenance events that were recorded more than once."""
    return quality.find_duplicate_incidents(
        DataFolder(spark, data_dir).read(INTERRUPTIONS, "interruption_id")
    )


def utilization_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report restated aircraft-days, their value ranges across versions, and whether the prediction changes."""
    data = DataFolder(spark, data_dir)
    return quality.find_restatements(data.usage(), data.daily_means(), data.tree())


def suspect_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find well-formed files whose mean is an outlier for their aircraft, which suggests a failing recorder."""
    return quality.find_outlier_flights(DataFolder(spark, data_dir).flight_means())
