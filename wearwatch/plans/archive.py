"""Queries that prepare and profile an archived, all-string training matrix."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.jobs.training import split_matrix
from wearwatch.operators import profiles, training_rows
from wearwatch.plans.folder import DataFolder
from wearwatch.sources.matrix_csv import read_matrix_csv, write_matrix_csv
from wearwatch.sources.scratch import new_scratch_location
from wearwatch.sources.tables import ARCHIVED_MATRIX


def typed_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the matrix into the training types and flag the rows that are usable for training."""
    return training_rows.with_usable_flag(DataFolder(spark, data_dir).archived_rows())


def matrix_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the usable rows as CSV and read them back."""
    location = new_scratch_location(spark, "csv")
    write_matrix_csv(DataFolder(spark, data_dir).training_rows(), location)
    return read_matrix_csv(spark, location)


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feature vector and an indexed label for each usable row."""
    return training_rows.assemble_features(DataFolder(spark, data_dir).training_rows())


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the labels in descending order, showing where unexpected labels would shift the class indices."""
    return training_rows.build_label_index(
        DataFolder(spark, data_dir).read(ARCHIVED_MATRIX)
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 70/30 split of the usable rows, and write both splits with their features."""
    splits = split_matrix(
        spark,
        ARCHIVED_MATRIX.located_in(data_dir),
        new_scratch_location(spark, "split"),
    )
    return splits.select("row_id", "label", "part")


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance and per-class summary statistics for each feature."""
    return profiles.profile_by_label(DataFolder(spark, data_dir).training_rows())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly drift of the scoring features against the archived matrix."""
    data = DataFolder(spark, data_dir)
    return profiles.compute_feature_drift(data.training_rows(), data.features())


def approx_split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's approximate bin boundaries for tree training."""
    return profiles.find_split_candidates(DataFolder(spark, data_dir).training_rows())


def best_gini_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact best Gini split of each feature, to measure the split quality lost to binning."""
    return profiles.find_best_gini_splits(DataFolder(spark, data_dir).training_rows())
