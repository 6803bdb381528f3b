"""Access to a folder's input tables and the intermediate results that many queries share."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wearwatch.models.registry import load_tree
from wearwatch.models.tree import Tree
from wearwatch.operators import (
    events,
    feed,
    matrix,
    scoring,
    sensor_files,
    training_rows,
    utilization,
)
from wearwatch.sources import tables
from wearwatch.sources.tables import FleetSources, Table


@dataclass(frozen=True)
class DataFolder:
    """A folder that holds the input tables under their default names. All DataFrames are lazy."""

    spark: SparkSession
    path: str

    @property
    def sources(self) -> FleetSources:
        """The locations of the matrix's three source tables."""
        return FleetSources.in_folder(self.path)

    @property
    def models(self) -> str:
        """The location of the saved tree models."""
        return tables.TREE_NODES.located_in(self.path)

    def read(self, table: Table, *extra_columns: str) -> DataFrame:
        """Read an input table without transforming it."""
        return table.read(self.spark, table.located_in(self.path), *extra_columns)

    def files(self) -> DataFrame:
        """Return the sensor files with the metadata parsed from their names."""
        return sensor_files.parse_file_names(self.read(tables.SENSOR_FILES))

    def flight_means(self, *extra_columns: str) -> DataFrame:
        """Return the sensor mean of each flight file."""
        return sensor_files.flight_means(
            sensor_files.summarize_files(self.files()), *extra_columns
        )

    def daily_means(self) -> DataFrame:
        """Return the sensor mean per aircraft and day, computed from the flight files."""
        return sensor_files.daily_means(self.files())

    def booked_readings(self) -> DataFrame:
        """Return the feed readings that are assigned to an aircraft and a flight day."""
        return feed.filter_assigned_readings(self.read(tables.SENSOR_FEED))

    def kept_readings(self) -> DataFrame:
        """Return the assigned readings, excluding duplicates, final readings and invalid values."""
        return feed.kept_readings(feed.build_flight_tracks(self.booked_readings()))

    def usage(self, *extra_columns: str) -> DataFrame:
        """Return the valid utilization rows."""
        return utilization.get_valid_rows(self.read(tables.UTILIZATION, *extra_columns))

    def unscheduled(self) -> DataFrame:
        """Return the unscheduled interruptions of all subsystems."""
        return events.unscheduled(self.read(tables.INTERRUPTIONS))

    def events(self, *extra_columns: str) -> DataFrame:
        """Return the maintenance events of the monitored subsystem."""
        return events.get_maintenance_events(
            self.read(tables.INTERRUPTIONS, *extra_columns)
        )

    def label_window(self) -> DataFrame:
        """Return the aircraft-days leading up to a maintenance event."""
        return events.label_window(self.events())

    def features(self) -> DataFrame:
        """Return the feature table, including duplicates."""
        return matrix.build_feature_rows(self.usage(), self.daily_means())

    def feature_days(self) -> DataFrame:
        """Return the distinct aircraft-days of the feature table."""
        return matrix.feature_days(self.usage(), self.daily_means())

    def distinct_matrix(self) -> DataFrame:
        """Return the deduplicated labelled matrix."""
        return matrix.build_distinct_matrix(
            self.usage(), self.daily_means(), self.label_window()
        )

    def requests(self, *extra_columns: str) -> DataFrame:
        """Return the prediction requests with their dates parsed."""
        return scoring.parse_request_day(self.read(tables.REQUESTS, *extra_columns))

    def archived_rows(self) -> DataFrame:
        """Return all rows of the archived matrix, parsed and validated."""
        return training_rows.validate_rows(self.read(tables.ARCHIVED_MATRIX))

    def training_rows(self) -> DataFrame:
        """Return the parsed rows of the archived matrix that are usable for training."""
        return training_rows.filter_usable_rows(self.archived_rows())

    def tree(self) -> Tree:
        """Load the current tree model."""
        return load_tree(self.spark, self.models)

    def scores(self) -> DataFrame:
        """Score every aircraft-day with the current tree model."""
        return scoring.score_aircraft_days(self.features(), self.tree())
