"""Jobs that update stored tables incrementally. Each call is one atomic commit."""

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wearwatch.domain import AIRCRAFT_DAY, DEFAULT_RULE, LabelRule
from wearwatch.errors import UsageError
from wearwatch.jobs import merges
from wearwatch.jobs.matrix import MATRIX
from wearwatch.operators import sensor_files, utilization
from wearwatch.session import in_parallel
from wearwatch.sources.progress import read_incremental
from wearwatch.sources.scratch import cached
from wearwatch.sources.store import Lookup, Store, StoredTable
from wearwatch.sources.tables import (
    INTERRUPTIONS,
    SENSOR_FILES,
    UTILIZATION,
    FleetSources,
)

LATEST_UTILIZATION = StoredTable(
    "latest_usage",
    "aircraft string, day date, fh double, fc int, dm int, loaded_at timestamp_ntz",
    keys=AIRCRAFT_DAY,
)
REJECTED_UTILIZATION = StoredTable(
    "rejected_usage",
    "aircraftid string, timeid date, flighthours double, flightcycles int, delayedminutes double, "
    "loaded_at timestamp_ntz, reason string, copies bigint",
    dated_by="loaded_at",
    keys=[*UTILIZATION.columns, "loaded_at", "reason"],
)


def upsert_daily_means(
    store: Store, files_df: DataFrame, drop_tail: bool = True
) -> DataFrame:
    """Merge a batch of sensor files into the stored daily means, deduplicating by path within and across batches."""
    store = store.opened_for("daily means", drop_tail=drop_tail)
    merges.merge_files(
        store,
        sensor_files.inspect_files(sensor_files.parse_file_names(files_df), drop_tail),
    )
    store.commit()
    return merges.read_daily_means(store)


def upsert_utilization(store: Store, raw_usage_df: DataFrame) -> DataFrame:
    """Upsert a batch of warehouse rows, keeping the most recently loaded record for each aircraft-day.

    Invalid rows are quarantined with their occurrence count in ``copies``. Duplicates belong to the same load, so
    the maximum count across batches is kept and replaying a batch does not increase it.
    """
    store = store.opened_for("utilization")

    def merge_valid() -> None:
        valid_df = utilization.get_valid_rows(raw_usage_df).select(
            *LATEST_UTILIZATION.columns
        )
        existing_df = Lookup(store, valid_df, AIRCRAFT_DAY).read(LATEST_UTILIZATION)
        store.upsert(
            LATEST_UTILIZATION, utilization.latest(valid_df.unionByName(existing_df))
        )

    def merge_rejected() -> None:
        keys = REJECTED_UTILIZATION.keys
        counts_df = REJECTED_UTILIZATION.conform(
            utilization.rejected(raw_usage_df)
            .groupBy(*keys)
            .agg(count("*").alias("copies"))
        )
        existing_df = Lookup(store, counts_df, keys, "loaded_at").read(
            REJECTED_UTILIZATION
        )
        store.upsert(
            REJECTED_UTILIZATION,
            counts_df.unionByName(existing_df)
            .groupBy(*keys)
            .agg(F.max("copies").alias("copies")),
        )

    in_parallel(store.spark, merge_valid, merge_rejected)
    store.commit()
    return store.read(LATEST_UTILIZATION)


def refresh_matrix(
    store: Store,
    sources: FleetSources,
    until: datetime | None = None,
    rule: LabelRule = DEFAULT_RULE,
    drop_tail: bool = True,
    model_location: str | None = None,
) -> DataFrame:
    """Merge all new source rows with a timestamp before ``until`` into the stored deduplicated matrix.

    Late-arriving rows are processed regardless of their age. Once a ``model_location`` has been set, the store also
    maintains a score for every aircraft-day, using the current model at that location.
    """
    store = store.opened_for("matrix", drop_tail=drop_tail, **asdict(rule))
    if model_location:
        store.notes["model"] = model_location
    batch_df = merges.union_arrivals(
        read_incremental(
            store, SENSOR_FILES, sources.sensor_files, "modified_at", until
        ),
        read_incremental(store, UTILIZATION, sources.utilization, "loaded_at", until),
        read_incremental(
            store, INTERRUPTIONS, sources.interruptions, "reported_at", until
        ),
        rule,
        drop_tail,
    )
    with cached(batch_df):
        merges.update_matrix(merges.merge_arrivals(store, batch_df))
    store.commit()
    return store.read(MATRIX)


def retract_files(store: Store, paths_df: DataFrame) -> None:
    """Retract the sensor files with the given ``path`` values from a store's means, matrix and scores.

    The source files are not modified. Their paths are recorded, so the operation is idempotent and later
    refreshes do not re-ingest them. Aircraft-days with no remaining readings are deleted.
    """
    store = store.latest()
    if store.settings.get("job") not in ("daily means", "matrix"):
        raise UsageError(f"there are no stored means or matrix at {store.location}")
    affected_days = merges.retract_from_daily_sums(store, paths_df)
    if store.settings["job"] == "matrix":
        merges.update_matrix(affected_days)
    store.commit()
