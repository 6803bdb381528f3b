"""Incrementally update aircraft-day labels as utilization rows and interruption reports arrive."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from wearwatch.domain import AIRCRAFT_DAY, DEFAULT_RULE, LabelRule
from wearwatch.functions.labels import to_label
from wearwatch.jobs.merges import StoredDays
from wearwatch.operators import events, utilization
from wearwatch.session import in_parallel
from wearwatch.sources.store import Store, StoredTable
from wearwatch.sources.tables import INTERRUPTIONS, UTILIZATION, FleetSources
from wearwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig, merge_stream

DAY_LABELS = StoredTable(
    "day_labels",
    "aircraft string, day date, events bigint, label string",
    keys=AIRCRAFT_DAY,
)
SERVICE_DAYS = StoredTable("service_days", "aircraft string, day date")
WARNINGS = StoredTable("warnings", "aircraft string, day date, interruption_id bigint")


def start_day_labels(
    store: Store,
    sources: FleetSources,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
    rule: LabelRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Label each service day, and relabel it when a late report arrives.

    The two streams are joined through stored tables of service days and of the days each event labels, so either
    side can arrive first and Spark keeps no state on the executors.
    """
    utilization_df = UTILIZATION.stream(
        store.spark, sources.utilization, **trigger_config.read_options
    )
    reports_df = INTERRUPTIONS.stream(
        store.spark,
        sources.interruptions,
        "interruption_id",
        **trigger_config.read_options
    )
    service_days_df = utilization.get_valid_rows(utilization_df).select(
        *AIRCRAFT_DAY, lit(False).alias("is_event")
    )
    warning_days_df = events.explode_warning_days(
        events.get_maintenance_events(reports_df, rule), rule.horizon_days
    )
    warnings_df = warning_days_df.select(*WARNINGS.columns, lit(True).alias("is_event"))
    updates_df = service_days_df.unionByName(warnings_df, allowMissingColumns=True)
    return merge_stream(
        updates_df,
        store.opened_for("labels", **asdict(rule)),
        _upsert_labels,
        trigger_config,
    )


def day_labels(store: Store) -> DataFrame:
    """Return the labels from the latest commit of `start_day_labels`."""
    return store.latest().read(DAY_LABELS)


def _upsert_labels(store: Store, batch: DataFrame) -> None:
    new_service_days_df, new_warnings_df = in_parallel(
        store.spark,
        lambda: store.add_distinct(SERVICE_DAYS, batch.where(~col("is_event"))),
        lambda: store.add_distinct(WARNINGS, batch.where("is_event")),
    )
    days = StoredDays(
        store, new_service_days_df.union(new_warnings_df.select(*AIRCRAFT_DAY))
    )
    if not days.is_empty:
        counts_df = days.read(SERVICE_DAYS).join(
            events.count_daily_events(days.read(WARNINGS)), AIRCRAFT_DAY, "left"
        )
        store.upsert(
            DAY_LABELS,
            counts_df.fillna({"events": 0}).withColumn(
                "label", to_label(col("events") > 0)
            ),
        )
