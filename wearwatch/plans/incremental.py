"""Queries that run the incremental jobs in two batches, split at a cutoff, and return the stored result."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when

from wearwatch.domain import AIRCRAFT_DAY, UTILIZATION_COLUMNS
from wearwatch.functions.dates import truncate_to_month
from wearwatch.functions.labels import is_maintenance
from wearwatch.jobs import merges
from wearwatch.jobs.incremental import (
    refresh_matrix,
    upsert_daily_means,
    upsert_utilization,
    retract_files,
)
from wearwatch.jobs.matrix import MATRIX, backfill_matrix
from wearwatch.operators.quality import find_outlier_flights
from wearwatch.plans.folder import DataFolder
from wearwatch.sources.progress import arrived_before
from wearwatch.sources.scratch import new_scratch_location
from wearwatch.sources.store import Store
from wearwatch.sources.tables import SENSOR_FILES, UTILIZATION, FleetSources

CUTOFF = datetime(2024, 3, 1)


def upsert_sensor_daily_mean(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Upsert daily means in two batches, replay the second, and return each stored mean with its upsert outcome."""
    files = DataFolder(spark, data_dir).read(SENSOR_FILES)
    before_cutoff = arrived_before("modified_at", cutoff)
    store = Store(spark, new_scratch_location(spark, "means"))
    upsert_daily_means(store, files.where(before_cutoff))
    initial_version = store.latest().version
    upsert_daily_means(store, files.where(~before_cutoff))
    means = upsert_daily_means(store, files.where(~before_cutoff))
    outcome = (
        when(col("updated_in") == initial_version, "unchanged")
        .when(col("inserted_in") > initial_version, "inserted")
        .otherwise("updated")
    )
    return means.select(
        *AIRCRAFT_DAY, "readings", "sensor_avg", outcome.alias("outcome")
    )


def upsert_latest_utilization(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Upsert utilization facts in two batches, replay the first, and return the stored table."""
    facts = DataFolder(spark, data_dir).read(UTILIZATION, "loaded_at")
    before_cutoff = arrived_before("loaded_at", cutoff)
    store = Store(spark, new_scratch_location(spark, "usage"))
    upsert_utilization(store, facts.where(before_cutoff))
    upsert_utilization(store, facts.where(~before_cutoff))
    return upsert_utilization(store, facts.where(before_cutoff))


def refresh_matrix_incrementally(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the refreshed matrix joined with each row's sensor mean and label as of the cutoff."""
    sources = FleetSources.in_folder(data_dir)
    store = Store(spark, new_scratch_location(spark, "refresh"))
    initial_df = refresh_matrix(store, sources, until=cutoff)
    refreshed_df = refresh_matrix(store, sources)
    old_values = initial_df.withColumnsRenamed(
        {"sensor_avg": "old_sensor_avg", "label": "old_label"}
    )
    return refreshed_df.join(old_values, [*AIRCRAFT_DAY, *UTILIZATION_COLUMNS], "left")


def withdraw_suspect_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract files from faulty recorders, replay the retraction, and compare each scored day before and after."""
    data = DataFolder(spark, data_dir)
    store = Store(spark, new_scratch_location(spark, "withdrawal"))
    refresh_matrix(store, data.sources, model_location=data.models)
    old_snapshot = store.latest()
    outlier_files = find_outlier_flights(data.flight_means())
    retract_files(store, outlier_files)
    retract_files(store, outlier_files)
    new_snapshot = store.latest()

    def count_by_aircraft_day(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*AIRCRAFT_DAY).agg(count("*").alias(alias))

    days = old_snapshot.read(merges.SCORES).select(
        *AIRCRAFT_DAY, col("predicted_label").alias("old_predicted_label")
    )
    for facts in (
        count_by_aircraft_day(
            new_snapshot.read(merges.RETRACTED_FILES), "withdrawn_files"
        ),
        merges.read_daily_means(old_snapshot).select(
            *AIRCRAFT_DAY, col("sensor_avg").alias("old_sensor_avg")
        ),
        merges.read_daily_means(new_snapshot),
        count_by_aircraft_day(new_snapshot.read(MATRIX), "matrix_rows"),
        new_snapshot.read(merges.SCORES),
    ):
        days = days.join(facts, AIRCRAFT_DAY, "left")
    outcome = when(col("readings") == 0, "removed").when(
        col("withdrawn_files") > 0, "corrected"
    )
    return days.fillna(0, ["withdrawn_files", "readings", "matrix_rows"]).select(
        *AIRCRAFT_DAY,
        "withdrawn_files",
        "old_sensor_avg",
        "old_predicted_label",
        "readings",
        "sensor_avg",
        "matrix_rows",
        "predicted_label",
        outcome.otherwise("unchanged").alias("outcome"),
    )


def backfill_matrix_by_month(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Backfill the matrix table up to the cutoff, resume for the remaining dates, and return a monthly summary."""
    sources = FleetSources.in_folder(data_dir)
    location = new_scratch_location(spark, "backfill")
    backfill_matrix(spark, sources, location, last=cutoff.date() - timedelta(days=1))
    matrix_df = backfill_matrix(spark, sources, location)
    return matrix_df.groupBy(truncate_to_month("day").alias("month")).agg(
        count("*").alias("matrix_rows"),
        count_if(is_maintenance()).alias("maintenance_rows"),
        count_distinct(*AIRCRAFT_DAY).alias("aircraft_days"),
        avg("sensor_avg").alias("mean_sensor_avg"),
    )
