"""Tests for sketches, resampling and clustering against brute-force references."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.odd_fleet import write_tables
from tests.support import assert_rows_equal, fetch_sql_pandas, fetch_sql_rows
from wearwatch.domain import FEATURES
from wearwatch.operators import feed, profiles
from wearwatch.plans import (
    archive,
    archive_sql,
    evaluation,
    monitoring,
    sensors,
    sensors_sql,
)
from wearwatch.sources.scratch import create_small_dataframe


def assert_quantile(
    values: pd.Series, quantile: float, estimate: float, rank_error: float
) -> None:
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_split_candidates_are_within_rank_error(spark, data_dir):
    splits = (
        archive.approx_split_candidates(spark, data_dir)
        .toPandas()
        .sort_values("cut_no")
    )
    for feature, values in (
        fetch_sql_pandas(data_dir, archive_sql.FEATURE_VALUES).groupby("feature").value
    ):
        feature_splits = splits[splits.feature == feature]
        assert (
            list(feature_splits.cut_no) == list(range(1, 32))
            and feature_splits.cut_value.is_monotonic_increasing
        )
        for split in feature_splits.itertuples():
            assert split.usable_rows == len(values)
            assert_quantile(values, split.cut_no / 32, split.cut_value, 0.002)


def test_sensor_quantiles_are_within_rank_error(spark, data_dir):
    bands = {
        row.aircraft: row
        for row in sensors.approx_sensor_quantiles(spark, data_dir).collect()
    }
    for aircraft, values in (
        fetch_sql_pandas(data_dir, sensors_sql.READINGS_WITHOUT_TAIL)
        .groupby("aircraft")
        .value
    ):
        band = bands.pop(aircraft)
        assert (band.readings, band.value_min, band.value_max) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in feed.BAND_QUANTILES.items():
            assert_quantile(values, quantile, band[name], 0.005)
    assert not bands


def test_reporting_counts_are_exact_at_low_cardinality(spark, data_dir):
    exact_counts_sql = """
    SELECT coalesce(month, 'all'), count(*), count(DISTINCT aircraft), count(DISTINCT flight_id),
           count(DISTINCT (aircraft, flight_day))
    FROM (SELECT *, strftime(flight_day, '%Y-%m') AS month FROM sensor_readings)
    WHERE aircraft IS NOT NULL AND flight_day IS NOT NULL GROUP BY ROLLUP (month)
    """
    assert_rows_equal(
        sensors.approx_reporting_counts(spark, data_dir),
        fetch_sql_rows(data_dir, exact_counts_sql),
    )


def test_high_cardinality_counts_are_within_tolerance_and_ignore_duplicates(spark):
    readings_df = spark.range(200_000).selectExpr(
        "id AS flight_id", "string(id % 50000) AS aircraft", "date'2024-01-01' day"
    )
    baseline, with_duplicates = (
        feed.estimate_distinct_counts(df).where("period = 'all'").first()
        for df in (
            readings_df,
            readings_df.union(readings_df.where("flight_id % 3 = 0")).repartition(5),
        )
    )
    assert (
        baseline[2:]
        == with_duplicates[2:]
        == pytest.approx((50_000, 200_000, 50_000), rel=0.05)
    )


def binomial_quantile(trials: int, probability: float, quantile: float) -> float:
    if probability in (0, 1):
        return probability
    log_pmf = [
        math.log(math.comb(trials, k))
        + k * math.log(probability)
        + (trials - k) * math.log1p(-probability)
        for k in range(trials + 1)
    ]
    return np.searchsorted(np.exp(log_pmf).cumsum(), quantile) / trials


def test_bootstrap_intervals_match_binomial_quantiles(spark, data_dir):
    intervals = {
        row[:2]: row
        for row in evaluation.bootstrap_metric_intervals(spark, data_dir).collect()
    }
    pairs = fetch_sql_pandas(data_dir, "SELECT * FROM evaluation_pairs")
    for run_id, run in pairs[
        pairs.label.isin([0, 1]) & pairs.prediction.isin([0, 1])
    ].groupby("run_id"):
        rows_by_metric = {
            "accuracy": run,
            "recall_1": run[run.label == 1],
            "precision_1": run[run.prediction == 1],
        }
        for metric, rows in rows_by_metric.items():
            if sample_size := len(rows):
                row, proportion = (
                    intervals.pop((run_id, metric)),
                    (rows.label == rows.prediction).mean(),
                )
                assert (row.cases, row.estimate) == (
                    sample_size,
                    proportion,
                ) and 0 <= row.low <= row.high <= 1
                tolerance = (
                    0.75 * math.sqrt(proportion * (1 - proportion) / sample_size)
                    + 2 / sample_size
                )
                expected_bounds = [
                    binomial_quantile(sample_size, proportion, quantile)
                    for quantile in (0.025, 0.975)
                ]
                assert [row.low, row.high] == pytest.approx(
                    expected_bounds, abs=tolerance
                )
    assert not intervals


def test_permutation_importance_averages_over_all_row_value_pairs(spark, odd_dir):
    latest_model_sql = "SELECT * FROM tree_nodes WHERE model_id = (SELECT max(model_id) FROM tree_nodes)"
    nodes = {
        node.node_no: node
        for node in fetch_sql_pandas(odd_dir, latest_model_sql).itertuples()
    }
    rows = fetch_sql_pandas(odd_dir, archive_sql.USABLE_ROWS).to_dict("records")

    def is_correct(row: dict) -> bool:
        node = nodes[0]
        while node.left_child != -1:
            node = nodes[
                (
                    node.left_child
                    if row[FEATURES[node.feature_index]] <= node.threshold
                    else node.right_child
                )
            ]
        return node.prediction == (row["label"] == "Maintenance")

    def compute_shuffled_accuracy(feature: str) -> float:
        return (
            sum(
                is_correct(row | {feature: other[feature]})
                for row in rows
                for other in rows
            )
            / len(rows) ** 2
        )

    accuracy = sum(map(is_correct, rows)) / len(rows)
    result = monitoring.permutation_importance(spark, odd_dir).collect()
    assert_rows_equal(
        result,
        [
            (feature, len(rows), accuracy, compute_shuffled_accuracy(feature))
            for feature in FEATURES
        ],
    )
    assert [row.shuffled_accuracy for row in result if row.feature == "fc"] == [
        accuracy
    ]


def test_regimes_minimize_within_cluster_sum_of_squares(spark, data_dir):
    result = sensors.sensor_regimes(spark, data_dir)
    expected_means = fetch_sql_rows(
        data_dir, f"SELECT path, value_mean FROM ({sensors_sql.FLIGHT_SENSOR_MEANS})"
    )
    assert_rows_equal(result.select("path", "value_mean"), expected_means)
    result_pdf = result.toPandas()
    regimes = result_pdf.groupby("regime").value_mean
    assert regimes.max()["normal"] < regimes.min()["raised"] and np.allclose(
        result_pdf.centre, regimes.transform("mean")
    )
    values = np.sort(result_pdf.value_mean)
    min_sse = min(
        sum(cluster.var() * len(cluster) for cluster in np.split(values, [split]))
        for split in range(1, len(values))
    )
    assert ((result_pdf.value_mean - result_pdf.centre) ** 2).sum() == pytest.approx(
        min_sse
    )


def test_flights_with_identical_means_are_all_normal(spark):
    flights_df = spark.range(3).select(
        col("id").cast("string").alias("path"), lit(7.0).alias("value_mean")
    )
    assert_rows_equal(
        profiles.cluster_flight_regimes(flights_df),
        [(path, 7.0, "normal", 7.0) for path in "012"],
    )


@pytest.mark.parametrize("far", [-1e20, -1e300, 1.5e308])
def test_outliers_form_separate_cluster_without_affecting_other_centroid(spark, far):
    records = [
        {"path": str(n), "value_mean": mean}
        for n, mean in enumerate([far, far, 30.0, 31.0, 32.0, 60.0])
    ]
    clustered_df = profiles.cluster_flight_regimes(
        create_small_dataframe(spark, records, "path string, value_mean double")
    )
    outlier_regime, inlier_regime = (
        ("normal", "raised") if far < 0 else ("raised", "normal")
    )
    assert_rows_equal(
        clustered_df.groupBy("regime", "centre").count(),
        [(outlier_regime, far, 2), (inlier_regime, 38.25, 4)],
    )


def test_empty_feed_returns_zero_total_counts(spark, tmp_path):
    input_dir = write_tables(tmp_path, sensor_readings=[])
    assert_rows_equal(
        sensors.approx_reporting_counts(spark, input_dir), [("all", 0, 0, 0, 0)]
    )
