"""Incrementally update the labelled matrix and retrain the decision tree as labels mature."""

import math
from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wearwatch.domain import DEFAULT_RULE, LabelRule
from wearwatch.jobs import merges
from wearwatch.jobs.matrix import MATRIX
from wearwatch.models.registry import load_for_scoring, save_model
from wearwatch.models.validation import (
    ChallengerResult,
    evaluate_challenger,
    is_label_known_before,
)
from wearwatch.sources.scratch import cached
from wearwatch.sources.store import Store
from wearwatch.sources.tables import (
    INTERRUPTIONS,
    SENSOR_FILES,
    UTILIZATION,
    FleetSources,
)
from wearwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig, merge_stream


@dataclass(frozen=True)
class RetrainPolicy:
    """Settings for label maturity and retraining frequency.

    The interruption log is considered complete up to ``report_lag_days`` before its latest report. A challenger is
    trained once that cutoff has advanced by ``every_days``. The last ``test_days`` days with mature labels form
    the test set, and at least ``min_rows`` earlier rows are required for training.
    """

    report_lag_days: int = 7
    every_days: int = 7
    min_rows: int = 50
    test_days: int = 14

    def accepts(self, result: ChallengerResult) -> bool:
        """Return whether to promote the challenger.

        It was trained on newer data, so it is accepted unless it is worse by more than the test's standard error.
        """
        return (
            result.test_rows > 0
            and result.candidate_correct
            >= result.current_correct - math.sqrt(result.test_rows) / 2
        )


WEEKLY_RETRAIN_POLICY = RetrainPolicy()


def start_retraining(
    store: Store,
    sources: FleetSources,
    model_location: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
    policy: RetrainPolicy = WEEKLY_RETRAIN_POLICY,
    rule: LabelRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Merge the three sources into the stored matrix, and evaluate a challenger against the saved model when due.

    The matrix and every new model use the saved model's ``drop_tail`` setting. Run
    `wearwatch.streaming.requests.start_live_request_scoring` alongside this stream to serve each model as it is
    published.
    """
    drop_tail = load_for_scoring(store.spark, model_location).drop_tail

    def merge_batch(state: Store, batch: DataFrame) -> None:
        merges.update_matrix(merges.merge_arrivals(state, batch))
        if not batch.where(col("source") == merges.FROM_INTERRUPTIONS).isEmpty():
            # Commit first so request scoring can see the new data without waiting for training.
            state.commit()
            _retrain_if_due(state, model_location, policy, rule)

    updates_df = merges.union_arrivals(
        SENSOR_FILES.stream(
            store.spark, sources.sensor_files, **trigger_config.read_options
        ),
        UTILIZATION.stream(
            store.spark, sources.utilization, "loaded_at", **trigger_config.read_options
        ),
        INTERRUPTIONS.stream(
            store.spark,
            sources.interruptions,
            "reported_at",
            **trigger_config.read_options,
        ),
        rule,
        drop_tail,
    )
    return merge_stream(
        updates_df,
        store.opened_for("matrix", drop_tail=drop_tail, **asdict(rule)),
        merge_batch,
        trigger_config,
    )


def _retrain_if_due(
    store: Store, model_location: str, policy: RetrainPolicy, rule: LabelRule
) -> None:
    """Train a challenger if retraining is due, and publish it if the policy accepts it.

    A published model records its own ``trained_until``, so replaying a batch does not publish another.
    """
    latest_arrivals = dict(store.notes["latest_arrival"])
    # Cap the latest report time at the other sources' latest arrival, so one bad timestamp cannot mark all labels mature.
    as_of = min(
        latest_arrivals.pop(merges.FROM_INTERRUPTIONS, ""),
        max(latest_arrivals.values(), default=""),
    )
    if not as_of:
        return
    cutoff_date = date.fromisoformat(as_of[:10]) - timedelta(
        days=policy.report_lag_days
    )

    def is_within_retrain_interval(day: date | None) -> bool:
        return day is not None and (cutoff_date - day).days < policy.every_days

    last_evaluation = store.notes.get("last_trial")
    if is_within_retrain_interval(
        last_evaluation and date.fromisoformat(last_evaluation["until"])
    ):
        return
    champion = load_for_scoring(store.spark, model_location)
    champion.require_rule(store.settings["drop_tail"])
    if is_within_retrain_interval(champion.trained_until):
        return
    test_start = cutoff_date - timedelta(days=rule.horizon_days + policy.test_days - 1)
    with cached(
        store.read(MATRIX).where(is_label_known_before(cutoff_date, rule.horizon_days))
    ) as mature_df:
        challenger, result = evaluate_challenger(
            champion, mature_df, test_start, rule.horizon_days, policy.min_rows
        )
    if challenger is None:
        return
    if accepted := policy.accepts(result):
        metadata = {"drop_tail": champion.drop_tail, "trained_until": cutoff_date}
        save_model(
            store.spark, challenger, model_location, champion.model_id + 1, **metadata
        )
    store.notes["last_trial"] = {
        "until": cutoff_date.isoformat(),
        "accepted": accepted,
        **result._asdict(),
    }
