"""Queries on the per-flight sensor files and the row-level sensor feed."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.jobs.extract import audit_sensor_files
from wearwatch.operators import cadence, feed, profiles, sensor_files
from wearwatch.plans.folder import DataFolder
from wearwatch.sources.scratch import new_scratch_location
from wearwatch.sources.tables import SENSOR_FEED, SENSOR_FILES


def sensor_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the day, route and aircraft from each file name and identify redelivered files."""
    return sensor_files.build_file_catalog(DataFolder(spark, data_dir).files())


def sensor_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why files are fully or partly excluded from the means, and write a list of those files."""
    return audit_sensor_files(
        spark, SENSOR_FILES.located_in(data_dir), new_scratch_location(spark, "audit")
    )


def flight_sensor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and mean of the readings in each flight file, excluding the final reading."""
    return DataFolder(spark, data_dir).flight_means()


def sensor_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensor mean per aircraft and flight day across all files, weighting readings equally."""
    return DataFolder(spark, data_dir).daily_means()


def sensor_mean_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily means under alternative rules for weighting, final readings and redeliveries."""
    return sensor_files.compute_mean_variants(DataFolder(spark, data_dir).files())


def sensor_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flight files into normal and elevated sensor regimes without using labels."""
    return profiles.cluster_flight_regimes(DataFolder(spark, data_dir).flight_means())


def readings_without_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated feed readings, excluding invalid values and each flight's final reading."""
    return DataFolder(spark, data_dir).kept_readings()


def merge_sensor_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's daily sensor mean across both the flight files and the feed."""
    data = DataFolder(spark, data_dir)
    return feed.compute_pooled_daily_means(data.flight_means(), data.kept_readings())


def reading_cadence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each flight's feed readings against the five-minute sampling interval."""
    return cadence.audit_cadence(DataFolder(spark, data_dir).read(SENSOR_FEED))


def sensor_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each aircraft's daily feed mean with its mean over the prior seven days, to detect rising wear."""
    return feed.compute_weekly_trend(DataFolder(spark, data_dir).kept_readings())


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the normal operating range of each aircraft's sensor from approximate quantiles of the feed."""
    return feed.compute_operating_bands(DataFolder(spark, data_dir).kept_readings())


def approx_reporting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of aircraft, flights and aircraft-days in the feed, per month and overall."""
    return feed.estimate_distinct_counts(DataFolder(spark, data_dir).booked_readings())
