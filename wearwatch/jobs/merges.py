"""Steps that merge new data into stored state, shared by the batch refreshes and the streaming jobs.

Every step is idempotent: it detects already applied records by their content, so replaying a batch after a
failure or receiving it twice has no effect. Each step writes only the aircraft-days that change. No step commits;
the caller commits all steps together.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wearwatch.domain import AIRCRAFT_DAY, DEFAULT_RULE, LabelRule
from wearwatch.jobs.matrix import MATRIX
from wearwatch.models.registry import SavedModel, load_for_scoring
from wearwatch.operators import events, matrix, scoring, sensor_files, utilization
from wearwatch.session import in_parallel
from wearwatch.sources.scratch import cached, create_small_dataframe
from wearwatch.sources.store import Lookup, Store, StoredTable

DAILY_SUMS = StoredTable(
    "daily_sums",
    "aircraft string, day date, files bigint, readings bigint, value_sum double, "
    "inserted_in bigint, updated_in bigint",
    keys=AIRCRAFT_DAY,
)
SEEN_FILES = StoredTable(
    "seen_files",
    "path string, aircraft string, day date, modified_at timestamp_ntz, readings bigint, value_sum double",
)
RETRACTED_FILES = StoredTable(
    "withdrawn_files", "path string, aircraft string, day date"
)
REJECTED_FILES = StoredTable(
    "rejected_files",
    "path string, modified_at timestamp_ntz, line_no int, line string, reason string",
    dated_by="modified_at",
)
UTILIZATION_VERSIONS = StoredTable(
    "usage_versions",
    "aircraft string, day date, fh double, fc int, dm int, loaded_at timestamp_ntz",
)
WARNING_DAYS = StoredTable("warning_days", "aircraft string, day date")
SCORES = StoredTable(
    "scores",
    "aircraft string, day date, probability double, predicted_label string",
    keys=AIRCRAFT_DAY,
)

FROM_FILES = "sensor_files"
FROM_UTILIZATION = "utilization"
FROM_INTERRUPTIONS = "interruptions"


class StoredDays(Lookup):
    """A store lookup restricted to exactly the aircraft-day keys in a DataFrame of any size."""

    def __init__(self, store: Store, df: DataFrame) -> None:
        self.days = df.select(*AIRCRAFT_DAY).dropna()
        super().__init__(store, self.days, AIRCRAFT_DAY)

    def means(self) -> DataFrame:
        """Return the sensor means for these aircraft-days."""
        return sensor_files.sums_to_means(self.read(DAILY_SUMS))

    def files(self) -> DataFrame:
        """Return the per-file sums for these aircraft-days, excluding retracted files."""
        return self.read(SEEN_FILES).join(
            self.read(RETRACTED_FILES), "path", "left_anti"
        )

    def scores(self, model: SavedModel) -> DataFrame:
        """Return the score and sensor mean for each of these aircraft-days with both utilization and sensor data."""
        return scoring.score_aircraft_days(
            matrix.build_feature_rows(self.read(UTILIZATION_VERSIONS), self.means()),
            model,
            "sensor_avg",
        )

    def to_rescore(self, model: SavedModel) -> "StoredDays":
        """Return these aircraft-days, plus all stored ones if the model changed. Record the model in ``scored_by``."""
        previous_identity, self.store.notes["scored_by"] = (
            self.store.notes.get("scored_by"),
            model.identity,
        )
        if previous_identity == model.identity:
            return self
        return StoredDays(
            self.store,
            self.days.union(self.store.read(DAILY_SUMS).select(*AIRCRAFT_DAY)),
        )

    def replace(self, table: StoredTable, df: DataFrame) -> None:
        """Replace all rows of ``table`` for these aircraft-days with ``df``."""
        if not self.is_empty:
            self.store.upsert(table, df, cancel=self.read(table))


def merge_files(store: Store, inspected: DataFrame) -> DataFrame:
    """Merge files with unseen paths into the daily sums, quarantine their rejected records and return the files.

    ``inserted_in`` and ``updated_in`` are the store versions in which an aircraft-day was inserted and last updated.
    """
    unseen_df = store.unseen(
        RETRACTED_FILES, store.unseen(SEEN_FILES, inspected, ["path"]), ["path"]
    )
    with cached(unseen_df.dropDuplicates(["path"])) as new_files_df:
        affected_days = StoredDays(store, new_files_df)
        if affected_days.is_empty and new_files_df.isEmpty():
            return create_small_dataframe(store.spark, [], SEEN_FILES.schema)
        version = lit(store.version + 1)
        new_sums_df = sensor_files.compute_daily_sums(new_files_df).withColumns(
            {"inserted_in": version, "updated_in": version}
        )
        merged_sums_df = (
            new_sums_df.unionByName(affected_days.read(DAILY_SUMS))
            .groupBy(*AIRCRAFT_DAY)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("files", "readings", "value_sum")
                ),
                F.min("inserted_in").alias("inserted_in"),
                F.max("updated_in").alias("updated_in"),
            )
        )
        appended_files_df, *_ = in_parallel(
            store.spark,
            lambda: store.append(SEEN_FILES, new_files_df),
            lambda: store.upsert(DAILY_SUMS, merged_sums_df),
            lambda: store.append(
                REJECTED_FILES, sensor_files.get_rejected_records(new_files_df)
            ),
        )
    return appended_files_df


def retract_from_daily_sums(store: Store, paths_df: DataFrame) -> StoredDays:
    """Permanently retract the files with the given ``path`` values from the daily sums; return the affected days.

    Sums are recomputed from the remaining files, because subtracting a very large value would leave a
    floating-point error. A file retracted before it arrives is ignored on arrival.
    """
    affected_days = StoredDays(
        store,
        store.add_distinct(
            RETRACTED_FILES,
            sensor_files.parse_file_names(paths_df.select("path").dropna()),
        ),
    )
    insert_versions_df = affected_days.read(DAILY_SUMS).select(
        *AIRCRAFT_DAY, "inserted_in"
    )
    sums_df = sensor_files.compute_daily_sums(affected_days.files()).join(
        insert_versions_df, AIRCRAFT_DAY
    )
    affected_days.replace(
        DAILY_SUMS, sums_df.withColumn("updated_in", lit(store.version + 1))
    )
    return affected_days


def union_arrivals(
    files_df: DataFrame,
    raw_usage_df: DataFrame,
    interruptions_df: DataFrame | None = None,
    rule: LabelRule = DEFAULT_RULE,
    drop_tail: bool = True,
) -> DataFrame:
    """Union the batch or streaming sources into one DataFrame, tagging each row with ``source`` and ``arrived_at``.

    Every row is keyed by the aircraft-day it affects, so an event appears once for each day it labels.
    """
    sources = {
        FROM_FILES: (
            sensor_files.inspect_files(
                sensor_files.parse_file_names(files_df), drop_tail
            ),
            "modified_at",
        ),
        FROM_UTILIZATION: (utilization.get_valid_rows(raw_usage_df), "loaded_at"),
    }
    if interruptions_df is not None:
        warning_days_df = events.explode_warning_days(
            events.get_maintenance_events(interruptions_df, rule), rule.horizon_days
        )
        sources[FROM_INTERRUPTIONS] = (
            warning_days_df.select(*AIRCRAFT_DAY, "reported_at"),
            "reported_at",
        )
    tagged_dfs = (
        df.withColumns({"source": lit(name), "arrived_at": col(timestamp_col)})
        for name, (df, timestamp_col) in sources.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def merge_arrivals(store: Store, batch_df: DataFrame) -> StoredDays:
    """Merge a cached batch from `union_arrivals` into the daily sums, utilization versions and warning days.

    Returns the aircraft-days that received new data. The latest timestamp of each source is recorded under
    ``latest_arrival``; it is used to schedule retraining and does not affect which rows are read.
    """
    batch_timestamps = dict(
        batch_df.groupBy("source").agg(F.max("arrived_at").cast("string")).collect()
    )

    def filter_by_source(source: str) -> DataFrame:
        return batch_df.where(col("source") == source)

    merge_steps = {
        FROM_FILES: lambda: merge_files(store, filter_by_source(FROM_FILES)),
        FROM_UTILIZATION: lambda: store.add_distinct(
            UTILIZATION_VERSIONS, filter_by_source(FROM_UTILIZATION)
        ),
        FROM_INTERRUPTIONS: lambda: store.add_distinct(
            WARNING_DAYS, filter_by_source(FROM_INTERRUPTIONS)
        ),
    }
    inserted_dfs = in_parallel(
        store.spark, *(merge_steps[source] for source in batch_timestamps)
    )
    stored_timestamps = store.notes.setdefault("latest_arrival", {})
    stored_timestamps.update(
        {
            source: max(ts, stored_timestamps.get(source, ""))
            for source, ts in batch_timestamps.items()
            if ts
        }
    )
    empty_df = create_small_dataframe(store.spark, [], WARNING_DAYS.schema)
    return StoredDays(
        store,
        reduce(
            lambda acc, df: acc.union(df.select(*AIRCRAFT_DAY)), inserted_dfs, empty_df
        ),
    )


def read_daily_means(store: Store) -> DataFrame:
    """Read the stored daily sums and convert them to means."""
    return sensor_files.sums_to_means(store.read(DAILY_SUMS))


def update_matrix(affected_days: StoredDays) -> None:
    """Upsert the matrix rows for the affected days, and their scores if the store metadata specifies a ``model``."""
    affected_days.replace(
        MATRIX,
        matrix.build_distinct_matrix(
            affected_days.read(UTILIZATION_VERSIONS),
            affected_days.means(),
            affected_days.read(WARNING_DAYS),
        ),
    )
    if model_location := affected_days.store.notes.get("model"):
        model = load_for_scoring(affected_days.store.spark, model_location)
        model.require_rule(affected_days.store.settings["drop_tail"])
        stale_days = affected_days.to_rescore(model)
        stale_days.replace(SCORES, stale_days.scores(model))
