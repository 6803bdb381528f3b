"""Atomic output writes.

Outputs are versioned by default: each run writes to a new subdirectory, which replaces the previous output.
With `mark_unversioned`, data is stored at the exact location, where any tool can read it, and is never overwritten.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wearwatch.errors import UsageError
from wearwatch.sources import filesystem
from wearwatch.sources.commits import CommitLog

UNVERSIONED_PREFIX = "plain:"

# Spark readers ignore files whose names start with an underscore.
_METADATA_FILE = "_notes.json"


def mark_unversioned(location: str) -> str:
    """Prefix a location so that it and all paths under it are written without version directories."""
    return UNVERSIONED_PREFIX + location.removeprefix(UNVERSIONED_PREFIX)


@contextmanager
def replacing(spark: SparkSession, location: str, **notes: Any) -> Iterator[str]:
    """Yield a new directory to write to. On success, publish it as the location's output with ``notes`` as metadata."""
    log = CommitLog(spark, location.removeprefix(UNVERSIONED_PREFIX))
    is_unversioned = location.startswith(UNVERSIONED_PREFIX)
    if is_unversioned and filesystem.exists(spark, log.location):
        raise UsageError(
            f"{log.location} exists already, and a plain output replaces nothing"
        )
    dir_name = log.new_folder()
    output_dir = (
        f"{log.location}.{uuid.uuid4().hex[:12]}.draft"
        if is_unversioned
        else f"{log.location}/{dir_name}"
    )
    yield output_dir
    if notes:
        filesystem.create_text_file(
            spark, f"{output_dir}/{_METADATA_FILE}", json.dumps(notes, indent=1)
        )
    if is_unversioned:
        filesystem.publish(spark, output_dir, log.location)
    else:
        log.commit([dir_name])


def resolve_current_folder(spark: SparkSession, location: str) -> str:
    """Return the latest version directory, or the location itself if it has no commits."""
    log = CommitLog(spark, location.removeprefix(UNVERSIONED_PREFIX))
    return (
        log.current_folders()[0]
        if log.version
        else location.removeprefix(UNVERSIONED_PREFIX)
    )


def read_metadata(spark: SparkSession, directory: str) -> dict[str, Any]:
    """Read the metadata of a directory from `resolve_current_folder`, or return an empty dict if it has none."""
    metadata_path = f"{directory}/{_METADATA_FILE}"
    has_metadata = not filesystem.is_file(spark, directory) and filesystem.exists(
        spark, metadata_path
    )
    return (
        json.loads(filesystem.read_text(spark, metadata_path)) if has_metadata else {}
    )


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the current version of the Parquet table at a location."""
    return spark.read.parquet(resolve_current_folder(spark, location))


def write_table(
    df: DataFrame, location: str, partition_by: str | None = None, **notes: Any
) -> DataFrame:
    """Overwrite the Parquet table at a location and return a DataFrame backed by the written files."""
    spark = df.sparkSession
    with replacing(spark, location, **notes) as output_dir:
        df.write.parquet(output_dir, partitionBy=partition_by)
    final_path = (
        location.removeprefix(UNVERSIONED_PREFIX)
        if location.startswith(UNVERSIONED_PREFIX)
        else output_dir
    )
    return spark.read.schema(df.schema).parquet(final_path)


def write_quarantine(rejected_df: DataFrame, location: str) -> DataFrame:
    """Overwrite a quarantine table. Rejected rows are sparse, so they are rebalanced to avoid small files."""
    return write_table(rejected_df.hint("rebalance"), location)


def write_report(report_df: DataFrame, location: str) -> None:
    """Overwrite a text report with the contents of the ``report`` column."""
    with replacing(report_df.sparkSession, location) as output_dir:
        report_df.select("report").write.text(output_dir)
