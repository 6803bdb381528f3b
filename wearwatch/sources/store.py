"""State store for the incremental and streaming jobs: Parquet tables with atomic multi-table commits.

Each table is partitioned by the calendar period of one column, so lookups can prune partitions.
Writes only add new files alongside the existing data. Keyed tables are merge-on-read: readers select the latest
rows for each key. Changes are visible immediately to the `Store` instance that made them, and to all others after
`Store.commit`.
"""

import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, date_add, lit, trunc
from pyspark.sql.types import StructType

from wearwatch.errors import UsageError
from wearwatch.operators.skew import KeyFilter
from wearwatch.sources import filesystem
from wearwatch.sources.commits import CommitLog
from wearwatch.sources.scratch import create_small_dataframe

PERIODS = ("day", "week", "month")

# Tiered compaction: each change adds a directory to its partitions, and this many directories with the same change
# count are merged into one. A row is therefore rewritten only when the change count grows by this factor.
_PACK_SIZE = 16

# Broadcast threshold. Each batch runs several lookups, and each broadcast first collects its keys on the driver.
_SMALL_BATCH_KEYS = 50_000

# Internal columns of keyed tables: the sequence number of the change that wrote a row, and a tombstone flag.
_CHANGE, _CANCELS = "_change", "_cancels"


@dataclass(frozen=True)
class StoredTable:
    """A table definition: its name, DDL schema, and the date or timestamp column used for partitioning.

    A table with ``keys`` supports upserts. Rows with the same key must have the same date.
    """

    name: str
    schema: str
    dated_by: str = "day"
    keys: Sequence[str] = ()

    @cached_property
    def struct(self) -> StructType:
        """The parsed schema."""
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return self.struct.fieldNames()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema."""
        return df.to(self.struct)


class Store:
    """A snapshot of the tables at a location, as of the latest commit when it was opened.

    ``period`` sets the partition granularity of a new store; an existing store keeps its own. ``notes`` is a small
    JSON object committed along with the tables, for metadata such as source read progress.
    """

    def __init__(
        self, spark: SparkSession, location: str, period: str = "month"
    ) -> None:
        if period not in PERIODS:
            raise ValueError(
                f"period must be one of {', '.join(PERIODS)}, not {period!r}"
            )
        self.spark = spark
        self._log = CommitLog(spark, location)
        self.period: str = self._log.entry.get("period", period)
        self.notes: dict[str, Any] = self._log.entry.get("notes", {})
        # Maps table -> period -> directory -> change count, with directories ordered oldest first.
        self._folders: dict[str, dict[str, dict[str, int]]] = self._log.entry.get(
            "tables", {}
        )
        self._changes: dict[str, int] = self._log.entry.get("changes", {})

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._log.version

    @property
    def location(self) -> str:
        """The root directory of the store."""
        return self._log.location

    @property
    def settings(self) -> dict[str, Any]:
        """The ``job`` that owns the store and its settings; empty for a new store."""
        return json.loads(self.notes.get("purpose", "{}"))

    def latest(self) -> "Store":
        """Reopen the store at the latest commit, without any uncommitted changes."""
        return Store(self.spark, self.location, self.period)

    def opened_for(self, job: str, **settings: Any) -> "Store":
        """Open the `latest` snapshot for writing. Fails if the store was built with a different job or settings."""
        store = self.latest()
        job_config = json.dumps({"job": job, **settings}, sort_keys=True)
        if (
            stored_config := store.notes.setdefault("purpose", job_config)
        ) != job_config:
            raise UsageError(
                f"the store at {self.location} was built for {stored_config}, not for {job_config}"
            )
        return store

    def commit(self) -> None:
        """Atomically commit all changes made through this instance."""
        active_dirs = {
            name
            for partitions in self._folders.values()
            for names in partitions.values()
            for name in names
        }
        state = {
            "period": self.period,
            "notes": self.notes,
            "tables": self._folders,
            "changes": self._changes,
        }
        self._log.commit(sorted(active_dirs), **state)

    def period_of(self, column: str) -> Column:
        """Return the partition value for a date or timestamp column."""
        day = col(column).cast("date")
        period_start = day if self.period == "day" else trunc(day, self.period)
        return coalesce(period_start.cast("string"), lit("undated")).alias("period")

    def periods_of(self, df: DataFrame, dated_by: str = "day") -> list[str]:
        """Collect the distinct partition values. Their number is bounded by the date range, whatever the row count."""
        return [
            row[0] for row in df.select(self.period_of(dated_by)).distinct().collect()
        ]

    def holds(self, table: StoredTable) -> bool:
        """Return whether the table has any partitions."""
        return bool(self._folders.get(table.name))

    def read(
        self,
        table: StoredTable,
        periods: Collection[str] | None = None,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table, optionally limited to the given partitions. A table that was never written is empty.

        ``prefilter`` filters rows by key or date before the latest version of each key is resolved.
        """
        partitions = self._folders.get(table.name, {})
        partition_dirs = (
            partitions
            if periods is None
            else {period: partitions.get(period, ()) for period in periods}
        )
        df = self._latest(table, partition_dirs, prefilter)
        return (
            df.where(col(_CANCELS).isNull()).select(*table.columns)
            if table.keys
            else df
        )

    def unseen(self, table: StoredTable, df: DataFrame, keys: list[str]) -> DataFrame:
        """Return the rows whose keys are not yet in the table. Rows with the same key must have the same date."""
        if not self.holds(table):
            return df
        return _null_safe_anti_join(
            df, Lookup(self, df, keys, table.dated_by).candidates(table), keys
        )

    def append(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Append rows to an unkeyed table and return a DataFrame backed by the written files."""
        return self._add(table, table.conform(df))

    def add_distinct(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Deduplicate ``df``, then append and return the rows that are not already in the table."""
        return self.append(
            table, self.unseen(table, table.conform(df).distinct(), table.columns)
        )

    def upsert(
        self, table: StoredTable, df: DataFrame, cancel: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows with matching keys. Also delete existing rows for keys in ``cancel``."""
        self._add(table, self._numbered(table, df, cancel))

    def replace(
        self, table: StoredTable, df: DataFrame, periods: Collection[str]
    ) -> None:
        """Overwrite the given partitions with ``df``."""
        dir_name, written_periods = self._write(
            table, self._numbered(table, df) if table.keys else table.conform(df)
        )
        if unexpected_periods := set(written_periods) - set(periods):
            raise ValueError(
                f"rows for {table.name} fall outside the replaced periods: {sorted(unexpected_periods)}"
            )
        partitions = self._folders.setdefault(table.name, {})
        for period in periods:
            partitions.pop(period, None)
        partitions.update({period: {dir_name: 1} for period in written_periods})

    def _numbered(
        self, table: StoredTable, df: DataFrame, cancel: DataFrame | None = None
    ) -> DataFrame:
        self._changes[table.name] = sequence_number = (
            self._changes.get(table.name, 0) + 1
        )
        df = table.conform(df).withColumn(_CANCELS, lit(None).cast("boolean"))
        if cancel is not None:
            delete_keys_df = cancel.select(
                *dict.fromkeys([*table.keys, table.dated_by])
            ).distinct()
            df = df.unionByName(
                delete_keys_df.withColumn(_CANCELS, lit(True)), allowMissingColumns=True
            )
        return df.withColumn(_CHANGE, lit(sequence_number).cast("bigint"))

    def _add(self, table: StoredTable, df: DataFrame) -> DataFrame:
        dir_name, written_periods = self._write(table, df)
        partitions = self._folders.setdefault(table.name, {})
        for period in written_periods:
            partitions.setdefault(period, {})[dir_name] = 1
        self._pack(table)
        return self._scan(table, dict.fromkeys(written_periods, [dir_name]))

    def _scan(
        self, table: StoredTable, partition_dirs: Mapping[str, Iterable[str]]
    ) -> DataFrame:
        schema = (
            f"{table.schema}, {_CANCELS} boolean, {_CHANGE} bigint"
            if table.keys
            else table.schema
        )
        paths = [
            f"{self.location}/{name}/period={period}"
            for period, names in partition_dirs.items()
            for name in names
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )

    def _latest(
        self,
        table: StoredTable,
        partition_dirs: Mapping[str, Iterable[str]],
        prefilter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Read the directories, dropping superseded rows. A partition's oldest (largest) directory supersedes none."""
        df = prefilter(self._scan(table, partition_dirs))
        delta_dirs = {
            period: list(names)[1:] for period, names in partition_dirs.items()
        }
        if not table.keys or not any(delta_dirs.values()):
            return df
        changes_df = (
            prefilter(self._scan(table, delta_dirs))
            .groupBy(*table.keys)
            .agg(F.max(_CHANGE).alias("_last"))
        )
        return _null_safe_anti_join(
            df, changes_df, table.keys, col(_CHANGE) < col("_last")
        )

    def _pack(self, table: StoredTable) -> None:
        """Compact the small files from streaming writes without rewriting large, older files each time."""
        partitions = self._folders[table.name]
        while to_compact := {
            period: names
            for period, dirs in partitions.items()
            if (names := _select_folders_to_compact(dirs))
        }:
            compacted_dir, _ = self._write(
                table, self._latest(table, to_compact, lambda df: df)
            )
            for period, names in to_compact.items():
                partitions[period][compacted_dir] = sum(
                    partitions[period].pop(name) for name in names
                )

    def _write(self, table: StoredTable, df: DataFrame) -> tuple[str, list[str]]:
        """Write ``df`` to a new directory and return the directory name and the partition values written."""
        dir_name = self._log.new_folder()
        path = f"{self._log.location}/{dir_name}"
        output_df = df.select("*", self.period_of(table.dated_by))
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            # AQE splits large partitions across tasks and coalesces small ones to limit the file count.
            output_df = output_df.hint("rebalance", "period")
        output_df.write.partitionBy("period").parquet(path)
        names = filesystem.list_names(self.spark, path)
        return dir_name, [
            name.removeprefix("period=") for name in names if name.startswith("period=")
        ]


class Lookup:
    """A lookup of stored rows whose ``keys`` match a row in ``df``. Rows with the same key must have the same date.

    Only the partitions and date range covered by the batch are read. For a small batch, non-matching rows are
    filtered out during the scan instead of being shuffled. For a large batch, neither the keys nor the matching
    stored rows are broadcast, here or in the downstream join.
    """

    def __init__(
        self, store: Store, df: DataFrame, keys: Sequence[str], dated_by: str = "day"
    ) -> None:
        self.store = store
        self._rows = df
        self._keys = keys
        self._dated_by = dated_by

    @property
    def is_empty(self) -> bool:
        """Whether there are no keys to look up."""
        return not self._extent.size

    def read(self, table: StoredTable) -> DataFrame:
        """Return exactly the table rows that match the lookup keys."""
        return self._read(table, lambda df: self._sieve.exactly(df))

    def candidates(self, table: StoredTable) -> DataFrame:
        """Return a superset of the matching table rows, for callers that then join on the keys."""
        return self._read(table, lambda df: self._sieve.passed(df))

    @cached_property
    def _extent(self) -> Row:
        day = col(self._dated_by).cast("date")
        return self._rows.agg(
            KeyFilter.size(self._keys).alias("size"),
            collect_set(self.store.period_of(self._dated_by)).alias("periods"),
            F.min(day).cast("string").alias("start"),
            date_add(F.max(day), 1).cast("string").alias("end"),
        ).first()

    @cached_property
    def _sieve(self) -> KeyFilter:
        return KeyFilter(
            self._rows.select(*self._keys), self._extent.size, _SMALL_BATCH_KEYS
        )

    def _read(
        self, table: StoredTable, filter_by_key: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if not self.store.holds(table):
            return self.store.read(table)
        ts = col(table.dated_by)
        dtype = table.struct[table.dated_by].dataType
        in_range = (ts >= lit(self._extent.start).cast(dtype)) & (
            ts < lit(self._extent.end).cast(dtype)
        )

        def prefilter(df: DataFrame) -> DataFrame:
            filtered_df = filter_by_key(df.where(in_range | ts.isNull()))
            return filtered_df if self._sieve.few else filtered_df.hint("merge")

        return self.store.read(table, self._extent.periods, prefilter)


def _select_folders_to_compact(change_counts: Mapping[str, int]) -> list[str]:
    min_count = min(change_counts.values())
    lowest_tier = [name for name, count in change_counts.items() if count == min_count]
    return lowest_tier if len(lowest_tier) >= _PACK_SIZE else []


def _null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], *conditions: Column
) -> DataFrame:
    """Left anti join on null-safe key equality and any additional conditions."""
    key_conditions = [
        col(f"rows.{key}").eqNullSafe(col(f"others.{key}")) for key in keys
    ]
    return left_df.alias("rows").join(
        right_df.alias("others"), [*key_conditions, *conditions], "left_anti"
    )
