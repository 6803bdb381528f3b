"""Tests that results are unchanged when a simulated executor loss drops all shuffle outputs and cached blocks."""

import pytest

from tests.support import assert_matches_sql, assert_rows_equal
from tests.test_queries_match_sql import REFERENCE_SQL
from wearwatch.plans import evaluation, incremental, matrix, sensors, streams, training
from wearwatch.session import in_parallel


@pytest.fixture
def losses(lose_executors, monkeypatch) -> list:
    """Simulate executor loss whenever a job is about to write cached data, and return a list with one entry per loss."""
    recorded_losses = []

    def run_after_executor_loss(*args):
        lose_executors()
        recorded_losses.append(args)
        return in_parallel(*args)

    # The patch target must match the name under which each module imports in_parallel.
    for module in ("jobs.matrix", "jobs.merges", "jobs.training", "streaming.sensors"):
        monkeypatch.setattr(f"wearwatch.{module}.in_parallel", run_after_executor_loss)
    return recorded_losses


@pytest.mark.parametrize(
    "query",
    [evaluation.threshold_sweep, sensors.sensor_file_catalog, sensors.sensor_regimes],
)
def test_checkpointed_plan_survives_executor_loss(
    spark, odd_dir, lose_executors, query
):
    result_df = query(spark, odd_dir)
    expected_rows = result_df.collect()
    lose_executors()
    assert_rows_equal(result_df, expected_rows)


@pytest.mark.parametrize(
    "query",
    [
        matrix.build_labelled_matrix,
        incremental.upsert_sensor_daily_mean,
        streams.stream_flight_means,
    ],
)
def test_job_recomputes_cached_data_after_executor_loss(spark, odd_dir, losses, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, REFERENCE_SQL[query])
    assert losses


@pytest.mark.parametrize(
    "query", [training.train_and_evaluate_tree, training.build_train_score]
)
def test_train_test_split_is_stable_after_executor_loss(spark, odd_dir, request, query):
    expected_rows = query(spark, odd_dir).collect()
    losses = request.getfixturevalue("losses")
    assert_rows_equal(query(spark, odd_dir), expected_rows)
    assert losses
