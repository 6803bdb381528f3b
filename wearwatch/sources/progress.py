"""Track which source files an incremental job has already processed.

Progress is tracked per file rather than by timestamp, because a row may arrive long after rows with later timestamps.
"""

from collections import defaultdict
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_from_unix_date, lit, unix_micros

from wearwatch.sources.outputs import resolve_current_folder
from wearwatch.sources.scratch import create_small_dataframe
from wearwatch.sources.store import Store, StoredTable
from wearwatch.sources.tables import Source, Table
from wearwatch.sources.walk import FileTree

# ``read_until`` is a per-file watermark: all earlier rows have been processed. A rewritten file counts as a new file.
READ_FILES = StoredTable(
    "read_files",
    "source string, file string, length bigint, modified_micros bigint, day date, read_until string",
)
_FILE_COLUMNS = ["source", "file", "length", "modified_micros", "day"]


def arrived_before(ts_col: str, cutoff: datetime) -> Column:
    """Return a predicate for arrival times before ``cutoff`` on the same clock, regardless of session time zone."""
    return col(ts_col) < lit(cutoff.isoformat()).cast("timestamp_ntz")


def read_incremental(
    store: Store,
    table: Table,
    source: Source,
    ts_col: str,
    until: datetime | None = None,
) -> DataFrame:
    """Return at least the unprocessed rows with timestamps before ``until``. The next commit marks them processed.

    Fully processed files are skipped. A source without a file listing, such as a database, is read in full on
    every run, so the caller must deduplicate against previously processed rows.
    """
    spark = store.spark
    extra_cols = [ts_col] if ts_col in table.extras else []
    if isinstance(source, str):
        source = resolve_current_folder(spark, source)
    df = table.read(spark, source, *extra_cols)
    if isinstance(source, str | FileTree):
        source_dir = source if isinstance(source, str) else source.root
        files_by_watermark = _claim_pending_files(
            store, table, source_dir, until or datetime.max
        )
        # Re-read the source after listing so the DataFrame includes every listed file.
        df = table.read(spark, source, *extra_cols)
        is_unprocessed = lit(False)
        for watermark, files in files_by_watermark.items():
            is_processed = (
                arrived_before(ts_col, datetime.fromisoformat(watermark)).eqNullSafe(
                    True
                )
                if watermark
                else lit(False)
            )
            is_unprocessed |= col("_metadata.file_path").isin(files) & ~is_processed
        pending_files = [
            file for files in files_by_watermark.values() for file in files
        ]
        df = df.where(col("_metadata.file_path").isin(pending_files) & is_unprocessed)
    return df.where(arrived_before(ts_col, until)) if until else df


def _claim_pending_files(
    store: Store, table: Table, source_dir: str, until: datetime
) -> dict[str | None, list[str]]:
    """Return files not yet read up to ``until``, grouped by previous watermark, and advance their watermarks.

    Paths are collected to the driver, which costs no more than the listing Spark holds for any file source.
    """
    listing_df = store.spark.read.load(
        source_dir, format="binaryFile", recursiveFileLookup=True
    )
    micros = unix_micros("modificationTime")
    day = date_from_unix_date((micros / 86_400e6).cast("int"))
    files_df = listing_df.select(
        lit(table.name), "_metadata.file_path", "length", micros, day
    ).toDF(*_FILE_COLUMNS)
    watermarks_df = (
        store.read(READ_FILES)
        .groupBy(*_FILE_COLUMNS)
        .agg(F.max("read_until").alias("read_until"))
    )
    cutoff = until.isoformat(timespec="microseconds")
    pending = (
        files_df.join(watermarks_df, _FILE_COLUMNS, "left")
        .where(coalesce("read_until", lit("")) < cutoff)
        .collect()
    )
    if pending:
        updates = [row.asDict() | {"read_until": cutoff} for row in pending]
        store.append(
            READ_FILES, create_small_dataframe(store.spark, updates, READ_FILES.schema)
        )
    files_by_watermark = defaultdict(list)
    for row in pending:
        files_by_watermark[row.read_until].append(row.file)
    return files_by_watermark
