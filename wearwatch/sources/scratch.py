"""Materialize reusable intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearwatch.session import setting
from wearwatch.sources import filesystem

Stage = Callable[[DataFrame], DataFrame]

# Data size per file: the target maximum, and the minimum that justifies a separate core.
TARGET_FILE_BYTES = 256 << 20
SMALL_FILE_BYTES = 4 << 20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wearwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_location(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/wearwatch-{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the checkpoint directory and delete it on exit."""
    with filesystem.own_folder(
        spark, f"{get_checkpoint_dir(spark)}/wearwatch-{purpose}"
    ) as temp_dir:
        yield temp_dir


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that stages a DataFrame as Parquet and reads it back. Staged tables are deleted on exit.

    Unlike a checkpoint, a staged table is compressed, supports column pruning, and gives the optimizer size statistics.
    """
    with scratch_folder(spark, purpose) as staging_dir:

        def stage(rows: DataFrame) -> DataFrame:
            location = f"{staging_dir}/{uuid.uuid4().hex[:12]}"
            with compacted(rows) as compacted_df:
                compacted_df.write.option("parquet.block.size", 32 << 20).parquet(
                    location, compression="zstd"
                )
            return spark.read.schema(rows.schema).parquet(location)

        yield stage


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame. Use this for plans that are returned before they are executed."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def fitting_file_count(rows: DataFrame) -> int:
    """Return the target file count, based on the size of the source tables or the materialized cache."""
    input_bytes = _estimate_input_bytes(rows)
    min_files = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        input_bytes // SMALL_FILE_BYTES + 1,
    )
    return min(max(min_files, input_bytes // TARGET_FILE_BYTES), 2**31 - 1)


@contextmanager
def compacted(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the DataFrame coalesced by size for writing, without reducing upstream parallelism.

    Aggregating a large table would otherwise produce one tiny file per task.
    """
    if _has_few_tasks(rows):
        yield rows
        return
    # Without this setting, AQE would not split skewed partitions in a cached plan's final join.
    with setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows.coalesce(fitting_file_count(rows))
    finally:
        rows.unpersist()


def compact_checkpoint(rows: DataFrame) -> DataFrame:
    """Coalesce a DataFrame according to its size, then checkpoint it with `checkpoint_rows`."""
    with compacted(rows) as compacted_df:
        return checkpoint_rows(compacted_df)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a deterministic DataFrame until exit. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as a model's nodes, with exact size statistics for the optimizer."""
    parsed_schema = StructType.fromDDL(schema)
    arrow_table = pa.table(
        {name: [record[name] for record in records] for name in parsed_schema.names}
    )
    return spark.createDataFrame(arrow_table, parsed_schema)


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Return Spark's estimate of the plan's total input size, which is very large if statistics are missing."""
    leaves = rows.select("*")._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def _has_few_tasks(rows: DataFrame) -> bool:
    """Return whether the input fits in one split per core and AQE coalesces small shuffle partitions."""
    spark = rows.sparkSession
    conf = spark._jsparkSession.sessionState().conf()
    coalesce_enabled = (
        conf.adaptiveExecutionEnabled() and conf.coalesceShufflePartitionsEnabled()
    )
    return (
        coalesce_enabled
        and _estimate_input_bytes(rows)
        <= spark.sparkContext.defaultParallelism * conf.filesMaxPartitionBytes()
    )
