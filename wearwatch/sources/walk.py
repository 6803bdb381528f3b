"""Read directory trees of small UTF-8 files as one row of ``path``, ``content`` and ``modified_at`` per file.

Paths are relative to the root. Files are read on the executors through Spark's binary file source.
"""

import gc
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    substr,
    timestamp_millis,
    url_decode,
)

from wearwatch.errors import UsageError
from wearwatch.session import setting
from wearwatch.sources import filesystem
from wearwatch.sources.scratch import new_scratch_location, create_small_dataframe

# Spark skips file names that start with a dot or an underscore, and cannot open names containing a colon.
_SPARK_IGNORED_NAME_PATTERN = re.compile(r"(?:^|/)(?:[._]|[^/]*:)[^/]*\Z|\._COPYING_\Z")
_MAX_BUFFERED_BYTES = 64 << 20
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_CACHE_SIZE_KEY = "spark.sql.hive.filesourcePartitionFileCacheSize"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_PARALLELISM_FIRST_KEY = "spark.sql.adaptive.coalescePartitions.parallelismFirst"


@dataclass(frozen=True)
class FileTree:
    """A directory tree that Spark lists in a single pass.

    Like every Spark file source, it holds the full listing on the driver and skips empty files and names that
    start with a dot or an underscore. `PagedFileTree` has neither limitation.
    """

    root: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files currently under the root."""
        root = filesystem.qualify_path(spark, self.root)
        return _load_files(spark.read, root, root)

    def stream(self, spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        """Stream files as they arrive under the root."""
        root = filesystem.qualify_path(spark, self.root)
        return _load_files(spark.readStream.options(**options), root, root)


@dataclass(frozen=True)
class PagedFileTree:
    """A directory tree of any size, nested or flat, that is read in pages of up to ``page_size`` files.

    All files are included: those Spark would skip are read during listing and added to the current page.
    Spark needs a few kilobytes per path, so ``page_size`` controls memory usage during the traversal.
    """

    root: str
    page_size: int = 20_000

    def pages(self, spark: SparkSession) -> Iterator[DataFrame]:
        """Yield the current files in one or more pages. A page is freed once the caller no longer references it."""
        if not filesystem.exists(spark, self.root):
            raise UsageError(f"there is no folder at {self.root}")
        root = filesystem.qualify_path(spark, self.root).rstrip("/")
        paths, buffered_files, buffered_bytes = [], [], 0
        for file in filesystem.walk(spark, root):
            if (
                len(paths) + len(buffered_files) == self.page_size
                or buffered_bytes > _MAX_BUFFERED_BYTES
            ):
                yield _load_page(spark, root, paths, buffered_files)
                paths, buffered_files, buffered_bytes = [], [], 0
                # JVM object handles are held in reference cycles, which keep earlier pages' listings in memory.
                gc.collect()
            if file.length and not _SPARK_IGNORED_NAME_PATTERN.search(file.path):
                paths.append(f"{root}/{file.path}")
            else:
                content = file.read() if file.length else b""
                buffered_files.append(
                    {
                        "path": file.path,
                        "content": content,
                        "millis": file.modified_millis(),
                    }
                )
                buffered_bytes += file.length
        yield _load_page(spark, root, paths, buffered_files)

    def pack(self, spark: SparkSession, output_dir: str) -> None:
        """Compact all files into a Parquet table of a few large files in a new directory."""
        for page_df in self.pages(spark):
            _append_page(page_df, output_dir)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current files, first compacting all pages but the last into the shared scratch directory."""
        pages, staging_dir = self.pages(spark), None
        last_page_df = next(pages)
        for page_df in pages:
            staging_dir = staging_dir or new_scratch_location(spark, "files")
            _append_page(last_page_df, staging_dir)
            last_page_df = page_df
        return (
            spark.read.parquet(staging_dir).union(last_page_df)
            if staging_dir
            else last_page_df
        )


def _load_files(reader, root: str, paths: str | list[str]) -> DataFrame:
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = reader.load(
        paths, format="binaryFile", schema=schema, recursiveFileLookup=True
    )
    # Spark applies filters on the metadata column before it opens any file.
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return files_df.select(
        substr(path, lit(len(root.rstrip("/")) + 2)).alias("path"),
        col("content").cast("string"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("modified_at"),
    )


def _load_page(
    spark: SparkSession, root: str, paths: list[str], buffered_files: list[dict]
) -> DataFrame:
    raw_df = create_small_dataframe(
        spark, buffered_files, "path string, content binary, millis bigint"
    )
    modified_at = timestamp_millis("millis").cast("timestamp_ntz").alias("modified_at")
    buffered_df = raw_df.select("path", col("content").cast("string"), modified_at)
    if not paths:
        return buffered_df
    # By default, Spark launches one listing task per path (up to 10,000), as if each were a directory.
    # It also keeps the listing in a cache that outlives the page.
    with setting(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    ), setting(spark, _LISTING_CACHE_SIZE_KEY, 0):
        return _load_files(
            spark.read.option("__globPaths__", False), root, paths
        ).union(buffered_df)


def _append_page(page_df: DataFrame, output_dir: str) -> None:
    """Append a page to the Parquet table, sizing tasks and output files by data volume.

    With the default open cost of 4 MB per file, Spark would launch thousands of tasks and retain metadata for each.
    """
    spark = page_df.sparkSession
    with setting(spark, _OPEN_COST_KEY, "4k"), setting(
        spark, _PARALLELISM_FIRST_KEY, "false"
    ):
        page_df.hint("rebalance").write.mode("append").parquet(output_dir)
