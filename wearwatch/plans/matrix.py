"""Queries that build the labelled matrix from the fleet's source tables."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.jobs.extract import extract_events, extract_utilization
from wearwatch.jobs.matrix import build_features, build_matrix
from wearwatch.operators import matrix, training_rows
from wearwatch.plans.folder import DataFolder
from wearwatch.sources.scratch import new_scratch_location
from wearwatch.sources.tables import INTERRUPTIONS, UTILIZATION, FleetSources


def load_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse's valid utilization rows as a typed table and quarantine the invalid rows."""
    return extract_utilization(
        spark, UTILIZATION.located_in(data_dir), new_scratch_location(spark, "usage")
    )


def load_maintenance_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the monitored subsystem's unscheduled maintenance events and write them as a table."""
    return extract_events(
        spark, INTERRUPTIONS.located_in(data_dir), new_scratch_location(spark, "events")
    )


def maintenance_label_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft-days in the week leading up to a maintenance event."""
    return DataFolder(spark, data_dir).label_window()


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join utilization with the sensor means on aircraft and day, and write the result as a table."""
    return build_features(
        spark, FleetSources.in_folder(data_dir), new_scratch_location(spark, "features")
    )


def build_labelled_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix, write it as a table and as CSV, and quarantine all rejected input."""
    return build_matrix(
        spark, FleetSources.in_folder(data_dir), new_scratch_location(spark, "matrix")
    )


def labelled_matrix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix without the duplicates caused by overlapping label windows and repeated utilization rows."""
    return DataFolder(spark, data_dir).distinct_matrix()


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feature table's aircraft-days 70/30 by hash, so assignments are stable as data grows."""
    return training_rows.hash_split(
        DataFolder(spark, data_dir).feature_days().drop("sensor_avg")
    )


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per label, the train/test leakage that duplicate matrix rows cause in a random split."""
    data = DataFolder(spark, data_dir)
    return matrix.estimate_split_leakage(
        data.usage(), data.daily_means(), data.label_window()
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per aircraft and month, the days excluded from the matrix because one source is missing."""
    data = DataFolder(spark, data_dir)
    return matrix.compute_source_coverage(
        data.usage(), data.daily_means(), data.label_window()
    )
