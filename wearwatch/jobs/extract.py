"""Jobs that extract a raw source into a clean table and quarantine invalid records with a rejection reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wearwatch.domain import AIRCRAFT_DAY, DEFAULT_RULE, LabelRule
from wearwatch.operators import events, sensor_files, utilization
from wearwatch.session import in_parallel
from wearwatch.sources.outputs import replacing, write_quarantine, write_table
from wearwatch.sources.tables import (
    INTERRUPTIONS,
    SENSOR_FILES,
    UTILIZATION,
    Source,
    snapshot,
)
from wearwatch.sources.walk import PagedFileTree


def extract_utilization(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write valid warehouse rows to ``output/utilization`` and invalid rows to ``output/quarantine``."""
    raw_df = snapshot(UTILIZATION.read(spark, source), source)
    return _write_with_quarantine(
        utilization.get_valid_rows(raw_df),
        utilization.rejected(raw_df),
        output,
        "utilization",
    )


def extract_events(
    spark: SparkSession, source: Source, output: str, rule: LabelRule = DEFAULT_RULE
) -> DataFrame:
    """Write the maintenance events to ``output/events`` and incomplete ones to ``output/quarantine``."""
    interruptions_df = snapshot(
        events.filter_monitored_interruptions(
            INTERRUPTIONS.read(spark, source, "interruption_id"), rule
        ),
        source,
    )
    events_df = events.get_maintenance_events(interruptions_df, rule).select(
        "interruption_id", *AIRCRAFT_DAY, "kind"
    )
    return _write_with_quarantine(
        events_df, events.get_rejected_events(interruptions_df, rule), output, "events"
    )


def ingest_sensor_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Ingest a directory tree of flight files into ``output/readings``, writing rejects to ``output/quarantine``.

    Opening a small file costs more than parsing it, so each is read once and compacted into the table
    ``output/files``. Readings are parsed from that table, and every other job can use it as its sensor file source.
    """
    with replacing(spark, f"{output}/files") as compacted_path:
        PagedFileTree(folder).pack(spark, compacted_path)
    files_df = sensor_files.parse_file_names(
        SENSOR_FILES.read(spark, f"{output}/files")
    )
    rejected_df = sensor_files.get_rejected_records(
        sensor_files.inspect_files(files_df)
    )
    return _write_with_quarantine(
        sensor_files.readings(files_df), rejected_df, output, "readings"
    )


def audit_sensor_files(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write every file's status to ``output/audit`` and the files that are not ok to ``output/not_ok``."""
    inspected_df = sensor_files.inspect_files(
        sensor_files.parse_file_names(SENSOR_FILES.read(spark, source))
    )
    audit_df = write_table(sensor_files.audit_files(inspected_df), f"{output}/audit")
    write_quarantine(audit_df.where(col("status") != "ok"), f"{output}/not_ok")
    return audit_df


def _write_with_quarantine(
    valid_df: DataFrame, rejected_df: DataFrame, output: str, table_name: str
) -> DataFrame:
    written_df, _ = in_parallel(
        valid_df.sparkSession,
        lambda: write_table(valid_df, f"{output}/{table_name}"),
        lambda: write_quarantine(rejected_df, f"{output}/quarantine"),
    )
    return written_df
