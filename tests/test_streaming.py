"""Tests that streams match batch results regardless of input order, micro-batch boundaries and restarts."""

import os
import random
import threading
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_fleet
from tests.odd_fleet import EARLY, make_flight_file, usage
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_rows_equal,
    count_written_rows,
)
from wearwatch.errors import ModelNotFoundError, UsageError
from wearwatch.jobs import merges
from wearwatch.models import validation
from wearwatch.models.registry import load_for_scoring, load_tree, load_trees, save_tree
from wearwatch.operators import skew
from wearwatch.plans import sensors_sql, streams_sql
from wearwatch.sources.store import Store
from wearwatch.sources.tables import TREE_NODES, Database, FleetSources
from wearwatch.sources.walk import FileTree
from wearwatch.streaming import alerts, labels, requests, retraining, sensors
from wearwatch.streaming.retraining import RetrainPolicy, start_retraining
from wearwatch.streaming.runner import TriggerConfig

ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)


class LandingZone:
    """Landing zone for test input files, with one folder per input table."""

    def __init__(self, root: Path) -> None:
        self.root, self._numbers = root, count()
        self.sources = FleetSources.in_folder(str(root))
        for table in odd_fleet.TABLES:
            os.makedirs(self.folder(table))

    def folder(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def drop(self, table: str, *rows: tuple) -> None:
        odd_fleet.write_table(
            Path(self.folder(table), f"{next(self._numbers)}.parquet"),
            table,
            list(rows),
        )

    def drop_shuffled(self, *tables: str) -> None:
        for table in tables:
            shuffled_rows = random.Random(table).sample(
                odd_fleet.TABLES[table], len(odd_fleet.TABLES[table])
            )
            for offset in range(3):
                self.drop(table, *shuffled_rows[offset::3])


@pytest.fixture
def landing(tmp_path) -> LandingZone:
    return LandingZone(tmp_path / "landing")


@pytest.fixture
def store(spark, out) -> Store:
    return Store(spark, out)


@pytest.fixture
def models(odd_dir) -> str:
    return TREE_NODES.located_in(odd_dir)


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Run a stream, fail it after its second batch is stored but before Spark checkpoints it, then restart it."""

    def run(start_query) -> None:
        original_commit = Store.commit

        def commit_then_fail(self):
            original_commit(self)
            if self.version == 2:
                raise Stop

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(Store, "commit", commit_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_daily_means(store, landing, odd_dir, run_with_a_stop):
    landing.drop_shuffled("sensor_files")
    run_with_a_stop(
        lambda: sensors.start_daily_means(
            store, landing.folder("sensor_files"), ONE_FILE_PER_TRIGGER
        )
    )
    assert_matches_sql(
        sensors.daily_means(store), odd_dir, sensors_sql.SENSOR_DAILY_MEAN
    )
    assert store.latest().read(merges.REJECTED_FILES).count() == 25


def test_daily_means_from_real_files(store, tmp_path):
    for folder, values in {"monday": (10, 20, 0), "june/late": (60, 0)}.items():
        path, content, _ = make_flight_file(
            "QA-AAA", date(2024, 1, 1), *values, folder=f"tree/{folder}"
        )
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_text(content)
        if "late" in folder:
            # Copy tools often preserve a file's original modification time.
            os.utime(tmp_path / path, (1e9, 1e9))
        sensors.start_daily_means(
            store, FileTree(f"{tmp_path}/tree")
        ).awaitTermination()
    assert_rows_equal(
        sensors.daily_means(store), [("QA-AAA", date(2024, 1, 1), 2, 3, 30.0)]
    )


def test_flight_means(store, landing, odd_dir, run_with_a_stop):
    landing.drop_shuffled("sensor_readings")
    run_with_a_stop(
        lambda: sensors.start_flight_means(
            store, landing.folder("sensor_readings"), ONE_FILE_PER_TRIGGER
        )
    )
    assert_matches_sql(sensors.flight_means(store), odd_dir, streams_sql.FLIGHT_MEANS)


def test_hourly_stats(store, landing, odd_dir, run_with_a_stop):
    landing.drop_shuffled("sensor_readings")
    run_with_a_stop(
        lambda: sensors.start_hourly_stats(
            store, landing.folder("sensor_readings"), ONE_FILE_PER_TRIGGER
        )
    )
    assert_matches_sql(
        sensors.hourly_stats(store), odd_dir, streams_sql.HOURLY_SENSOR_STATS
    )
    assert_rows_equal(
        store.latest().read(sensors.LATE_READINGS).select("value"),
        [(20.0,), (21.0,), (6.0,)],
    )


def test_day_labels(store, landing, odd_dir, run_with_a_stop):
    landing.drop_shuffled("aircraft_utilization", "operation_interruptions")
    run_with_a_stop(
        lambda: labels.start_day_labels(store, landing.sources, ONE_FILE_PER_TRIGGER)
    )
    assert_matches_sql(labels.day_labels(store), odd_dir, streams_sql.DAY_LABELS)


def test_request_scoring(store, landing, odd_dir, odd_sources, models, run_with_a_stop):
    landing.drop_shuffled("score_requests")
    requests_path = landing.folder("score_requests")
    run_with_a_stop(
        lambda: requests.start_request_scoring(
            store, requests_path, odd_sources, models, ONE_FILE_PER_TRIGGER
        )
    )
    answers_df = requests.answers(store).drop("model_id", "trained_until")
    assert_matches_sql(answers_df, odd_dir, streams_sql.TIMESTAMPED_ANSWERS)


def test_alerts(store, landing, odd_dir, models, run_with_a_stop):
    landing.drop_shuffled("sensor_files", "aircraft_utilization")
    run_with_a_stop(
        lambda: alerts.start_alerts(
            store, landing.sources, models, ONE_FILE_PER_TRIGGER
        )
    )
    assert_matches_sql(
        alerts.standing_alerts(store), odd_dir, streams_sql.ACTIVE_ALERTS
    )


def test_alert_requires_both_sources_and_is_retracted_by_late_file(
    store, landing, models
):
    day = date(2024, 1, 1)
    steps = [
        ("sensor_files", make_flight_file("QA-AAA", day, 60, 0), []),
        ("aircraft_utilization", usage("QA-AAA", day), [("QA-AAA", day, 0.6, 60.0)]),
        ("sensor_files", make_flight_file("QA-AAA", day, 1, 1, 0, folder="late"), []),
    ]
    for table, row, expected_alerts in steps:
        landing.drop(table, row)
        alerts.start_alerts(store, landing.sources, models).awaitTermination()
        assert_rows_equal(alerts.standing_alerts(store), expected_alerts)


def test_streams_fail_to_start_without_model(spark, store, landing, tmp_path):
    missing_model_path = str(tmp_path / "no-model")
    requests_path = landing.folder("score_requests")
    for start_query in (
        lambda: requests.start_request_scoring(
            store, requests_path, landing.sources, missing_model_path
        ),
        lambda: requests.start_live_request_scoring(
            store, requests_path, store, missing_model_path
        ),
        lambda: alerts.start_alerts(store, landing.sources, missing_model_path),
    ):
        with pytest.raises(ModelNotFoundError):
            start_query()
    assert not spark.streams.active


def test_stream_rejects_mismatched_store_and_non_file_source(store, landing):
    store.opened_for("flight means").commit()
    with pytest.raises(UsageError, match="built for .*flight means"):
        sensors.start_hourly_stats(store, landing.folder("sensor_readings"))
    with pytest.raises(UsageError, match="where files land"):
        sensors.start_flight_means(store, Database({}))


@pytest.mark.parametrize("limit", [0, skew.MAX_BROADCAST_KEYS])
def test_new_model_rescores_all_alerts_above_and_below_broadcast_limit(
    spark, store, landing, odd_dir, models, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", limit)
    *initial_rows, last_row = odd_fleet.TABLES["aircraft_utilization"]
    landing.drop("sensor_files", *odd_fleet.TABLES["sensor_files"])
    for tree, rows in zip(
        reversed(load_trees(spark, models, newest=2)),
        (initial_rows, [last_row]),
        strict=True,
    ):
        save_tree(spark, tree, f"{tmp_path}/model")
        landing.drop("aircraft_utilization", *rows)
        alerts.start_alerts(
            store, landing.sources, f"{tmp_path}/model"
        ).awaitTermination()
    assert_matches_sql(
        alerts.standing_alerts(store), odd_dir, streams_sql.ACTIVE_ALERTS
    )


def test_new_reading_writes_only_affected_rows(spark, landing, tmp_path):
    def make_reading(flight_id: int, minute: int) -> tuple:
        ts = datetime(2024, 1, 1, 12, minute)
        return flight_id, f"QA-{flight_id:03}", ts.date(), ts, 40.0, ts

    streams = {
        f"{tmp_path}/flights": sensors.start_flight_means,
        f"{tmp_path}/hours": sensors.start_hourly_stats,
    }
    for rows, expected_count in (
        ([make_reading(flight_id, 0) for flight_id in range(500)], 1000),
        ([make_reading(7, 5)], 1002),
    ):
        landing.drop("sensor_readings", *rows)
        for store_path, start_query in streams.items():
            start_query(
                Store(spark, store_path), landing.folder("sensor_readings")
            ).awaitTermination()
            assert count_written_rows(store_path) == expected_count


class RetrainingScenario:
    """One aircraft with elevated readings before faults on 14 January and 9 February, and an uninformative initial tree."""

    def __init__(self, spark, landing: LandingZone, models: str) -> None:
        self.landing = landing
        self.model = f"{landing.root}/model"
        self.fleet = Store(spark, f"{landing.root}/fleet")
        save_tree(spark, load_trees(spark, models)[-1], self.model)
        days = [date(2024, 1, 1) + timedelta(days=n) for n in range(50)]
        elevated_days = {
            fault_day - timedelta(days=n)
            for fault_day in (date(2024, 1, 14), date(2024, 2, 9))
            for n in range(7)
        }
        landing.drop(
            "sensor_files",
            *(
                make_flight_file("QA-AAA", day, 60 if day in elevated_days else 30, 0)
                for day in days
            ),
        )
        landing.drop("aircraft_utilization", *(usage("QA-AAA", day) for day in days))

    def report(self, event_id: int, start_time: datetime) -> None:
        self.landing.drop(
            "operation_interruptions",
            (event_id, "QA-AAA", start_time, "3453", "Delay", start_time),
        )

    def start(self):
        policy = RetrainPolicy(
            report_lag_days=2, every_days=7, min_rows=20, test_days=3
        )
        return start_retraining(
            self.fleet, self.landing.sources, self.model, policy=policy
        )


@pytest.fixture
def trainer(spark, landing, models) -> RetrainingScenario:
    return RetrainingScenario(spark, landing, models)


def test_requests_are_served_during_retraining_and_then_by_new_model(
    spark, store, landing, trainer, monkeypatch
):
    requests_path = landing.folder("score_requests")
    serving_query = requests.start_live_request_scoring(
        store, requests_path, trainer.fleet, trainer.model, TriggerConfig("0 seconds")
    )
    fit_started = threading.Event()
    resume_fit = threading.Event()
    original_fit = validation.fit

    def blocking_fit(*args):
        fit_started.set()
        assert resume_fit.wait(120)
        return original_fit(*args)

    def submit_request_and_wait(request_id: int) -> None:
        landing.drop("score_requests", (request_id, "QA-AAA", "100124", EARLY))
        while requests.answers(store).count() < request_id:
            serving_query.processAllAvailable()

    monkeypatch.setattr(validation, "fit", blocking_fit)
    trainer.report(1, datetime(2024, 1, 14))
    trainer.start().awaitTermination()
    assert not fit_started.is_set()

    trainer.report(2, datetime(2024, 2, 9))
    training_query = trainer.start()
    assert fit_started.wait(120)
    submit_request_and_wait(1)
    resume_fit.set()
    training_query.awaitTermination()
    submit_request_and_wait(2)
    trainer.report(3, datetime(2024, 2, 10))
    trainer.start().awaitTermination()
    submit_request_and_wait(3)

    assert serving_query.isActive
    retrained_answer = (4, date(2024, 2, 7), "Maintenance")
    assert_rows_equal(
        requests.answers(store).select(
            "request_id", "model_id", "trained_until", "predicted_label"
        ),
        [(1, 3, None, "NoMaintenance"), (2, *retrained_answer), (3, *retrained_answer)],
    )
    # The event log finalizes January's labels. The last three days are the test set, and the six days
    # before them are excluded from training because their label windows overlap it.
    assert load_tree(spark, trainer.model).routes[0].end.class_counts == [15, 7]


def test_restart_after_save_does_not_publish_duplicate_model(
    spark, trainer, monkeypatch
):
    original_save = retraining.save_model

    def save_then_fail(*args, **kwargs):
        original_save(*args, **kwargs)
        raise Stop

    trainer.report(1, datetime(2024, 1, 14))
    trainer.report(2, datetime(2024, 2, 9))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(retraining, "save_model", save_then_fail)
        trainer.start().awaitTermination()
    published_model = load_for_scoring(spark, trainer.model)
    trainer.start().awaitTermination()
    assert (
        published_model.model_id == 4
        and load_for_scoring(spark, trainer.model).identity == published_model.identity
    )


def test_underperforming_candidate_model_is_not_published(spark, trainer):
    # These fake events label January's low-reading days as due for maintenance, which the test set contradicts.
    for event_id, start_time in enumerate(
        [datetime(2024, 1, 7), datetime(2024, 1, 21), datetime(2024, 2, 9)]
    ):
        trainer.report(event_id, start_time)
    trainer.start().awaitTermination()
    trial = trainer.fleet.latest().notes["last_trial"]
    assert (
        trial["accepted"],
        trial["current_correct"],
        trial["candidate_correct"],
    ) == (False, 3, 0)
    assert load_for_scoring(spark, trainer.model).model_id == 3
