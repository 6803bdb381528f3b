"""Raise and clear maintenance alerts as sensor files and utilization rows arrive in either order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wearwatch.domain import AIRCRAFT_DAY
from wearwatch.functions.labels import is_maintenance
from wearwatch.jobs import merges
from wearwatch.models.registry import load_for_scoring
from wearwatch.sources.store import Store, StoredTable
from wearwatch.sources.tables import SENSOR_FILES, UTILIZATION, FleetSources
from wearwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig, merge_stream

ALERTS = StoredTable(
    "alerts",
    "aircraft string, day date, probability double, sensor_avg double",
    keys=AIRCRAFT_DAY,
)


def start_alerts(
    store: Store,
    sources: FleetSources,
    model_location: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Score each aircraft-day once it appears in both sources, and rescore it when either has new data for it.

    An alert stays active while the prediction is Maintenance, so a later file can clear it. All alerts come from
    the same model: restarting with a different one first rescores every stored day.
    """
    model = load_for_scoring(store.spark, model_location)
    store = store.opened_for("alerts", drop_tail=model.drop_tail)

    def rescore(days: merges.StoredDays) -> None:
        days.replace(
            ALERTS, days.scores(model).where(is_maintenance("predicted_label"))
        )

    if store.notes.setdefault("scored_by", model.identity) != model.identity:
        rescore(merges.StoredDays(store, store.read(ALERTS)).to_rescore(model))
        store.commit()

    updates_df = merges.union_arrivals(
        SENSOR_FILES.stream(
            store.spark, sources.sensor_files, **trigger_config.read_options
        ),
        UTILIZATION.stream(
            store.spark, sources.utilization, "loaded_at", **trigger_config.read_options
        ),
        drop_tail=model.drop_tail,
    )
    return merge_stream(
        updates_df,
        store,
        lambda state, df: rescore(merges.merge_arrivals(state, df)),
        trigger_config,
    )


def standing_alerts(store: Store) -> DataFrame:
    """Return the active alerts from the latest commit of `start_alerts`."""
    return store.latest().read(ALERTS)
