"""Score prediction requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from wearwatch.domain import AIRCRAFT_DAY
from wearwatch.jobs import merges
from wearwatch.models.registry import SavedModel, load_for_scoring
from wearwatch.operators import scoring, sensor_files, utilization
from wearwatch.operators.skew import KeyFilter
from wearwatch.sources.outputs import resolve_current_folder, write_table
from wearwatch.sources.store import Lookup, Store, StoredTable
from wearwatch.sources.tables import REQUESTS, SENSOR_FILES, UTILIZATION, FleetSources
from wearwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig, merge_stream

ANSWERS = StoredTable(
    "answers",
    "request_id bigint, requested_at timestamp_ntz, aircraft string, day date, status string, "
    "predicted_label string, model_id bigint, trained_until date",
    dated_by="requested_at",
)


def start_request_scoring(
    store: Store,
    requests_path: str,
    sources: FleetSources,
    model_location: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Respond to each request exactly once, using the fleet data and model available at startup.

    Every aircraft-day is scored up front, so each micro-batch only looks up precomputed responses.
    """
    model = load_for_scoring(store.spark, model_location)
    files_df = sensor_files.parse_file_names(
        SENSOR_FILES.read(store.spark, sources.sensor_files)
    )
    utilization_df = utilization.get_valid_rows(
        UTILIZATION.read(store.spark, sources.utilization)
    )
    scored_df = scoring.build_daily_responses(
        utilization_df, sensor_files.daily_means(files_df, model.drop_tail), model
    )
    lookup_df = write_table(scored_df, f"{store.location}/day_answers")

    def score_batch(state: Store, batch: DataFrame) -> None:
        responses_df = scoring.score_requests(
            batch, KeyFilter(batch.select(*AIRCRAFT_DAY)).passed(lookup_df)
        )
        _append_answers(state, responses_df, batch, model)

    return merge_stream(
        _read_request_stream(store.spark, requests_path, trigger_config),
        store.opened_for("answers"),
        score_batch,
        trigger_config,
    )


def start_live_request_scoring(
    store: Store,
    requests_path: str,
    fleet_store: Store,
    model_location: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Respond to each request exactly once, using the latest model and the fleet data as of the request time.

    ``fleet_store`` is the store written by the retraining stream or the matrix refresh. Each micro-batch reads
    the latest commits, so a new model is picked up between batches without downtime.
    """
    model = load_for_scoring(store.spark, model_location)

    def score_batch(state: Store, batch: DataFrame) -> None:
        nonlocal model
        model_dir = resolve_current_folder(state.spark, model_location)
        # Versioned directories are immutable, but an unversioned tree table may now contain a newer model.
        if model_dir != model.folder or model_dir == model_location:
            model = load_for_scoring(state.spark, model_location)
        fleet_snapshot = fleet_store.latest()
        model.require_rule(fleet_snapshot.settings.get("drop_tail", model.drop_tail))
        days = merges.StoredDays(fleet_snapshot, batch)
        responses_df = scoring.score_requests_as_of(
            batch, days.read(merges.UTILIZATION_VERSIONS), days.files(), model
        )
        _append_answers(state, responses_df, batch, model)

    return merge_stream(
        _read_request_stream(store.spark, requests_path, trigger_config),
        store.opened_for("answers"),
        score_batch,
        trigger_config,
    )


def answers(store: Store) -> DataFrame:
    """Return the responses committed by either stream, each with its model's ID and ``trained_until`` date."""
    return store.latest().read(ANSWERS)


def _read_request_stream(
    spark: SparkSession, source: str, trigger_config: TriggerConfig
) -> DataFrame:
    return scoring.parse_request_day(
        REQUESTS.stream(spark, source, "requested_at", **trigger_config.read_options)
    )


def _append_answers(
    store: Store, responses_df: DataFrame, batch: DataFrame, model: SavedModel
) -> None:
    """Append the batch's responses, skipping requests that already have a stored response."""
    existing_df = Lookup(store, batch, ["request_id"], "requested_at").candidates(
        ANSWERS
    )
    model_columns = {
        "model_id": lit(model.model_id),
        "trained_until": lit(model.trained_until).cast("date"),
    }
    store.append(
        ANSWERS,
        responses_df.join(existing_df, "request_id", "left_anti").withColumns(
            model_columns
        ),
    )
