"""Scalability tests for large, skewed data: hot key splitting, single scans, pruning and predicate pushdown."""

import math
import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, desc, spark_partition_id

from tests.odd_fleet import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    settings,
)
from tests.test_queries_match_sql import REFERENCE_SQL
from wearwatch.operators import feed, matrix, scoring, sensor_files, skew
from wearwatch.plans import (
    archive,
    evaluation,
    incremental,
    monitoring,
    quality,
    reliability,
    sensors,
)
from wearwatch.plans import scoring as scoring_queries
from wearwatch.plans.folder import DataFolder
from wearwatch.plans.matrix import hash_split, labelled_matrix_dedup, source_coverage
from wearwatch.sources.tables import SENSOR_FILES

DAY_EXPR = "date'2024-01-10' AS day"


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Lower Spark's size thresholds so that small datasets get the same execution plans as large ones."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, thresholds):
        yield


def make_aircraft_df(spark, *columns: str, hot: bool = False):
    """Create one row for each of 20 aircraft, plus 60,000 more for aircraft '0' if ``hot`` is set."""
    ids_df = spark.range(60_020 if hot else 20, numPartitions=8)
    return ids_df.selectExpr(
        "string(if(id < 20, id, 0)) AS aircraft", DAY_EXPR, *columns
    )


def make_utilization_df(spark, hot: bool = False):
    return make_aircraft_df(spark, "double(id) AS fh", "1 AS fc", "0 AS dm", hot=hot)


@pytest.mark.parametrize("hot_side", ["usage", "events"])
def test_matrix_join_splits_hot_key_on_either_side(spark, hot_side):
    means_df = make_aircraft_df(spark, "50D AS sensor_avg")
    events_df = make_aircraft_df(spark, hot=hot_side == "events")
    matrix_df = matrix.build_labelled_matrix(
        make_utilization_df(spark, hot=hot_side == "usage"),
        means_df.distinct(),
        events_df,
    )
    partition_sizes = [
        row["count"]
        for row in matrix_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_020 and max(partition_sizes) < 20_000


def test_daily_and_request_scoring_use_skew_join_for_hot_key(spark, odd_dir):
    tree = DataFolder(spark, odd_dir).tree()
    means_df = make_aircraft_df(spark, "50D AS sensor_avg").distinct()
    assert "skew=true" in get_executed_plan(
        scoring.build_daily_responses(
            make_utilization_df(spark, hot=True), means_df, tree
        )
    )
    requests_df = make_aircraft_df(spark, "id AS request_id", hot=True)
    assert "skew=true" in get_executed_plan(
        scoring.score_requests(
            requests_df,
            scoring.build_daily_responses(make_utilization_df(spark), means_df, tree),
        )
    )


def test_running_totals_match_window_sum_and_split_skewed_group(spark):
    df = spark.range(9_000).selectExpr(
        "if(id % 2 = 0, 0, id % 7) AS group", "hash(id) AS position", "id % 5 AS n"
    )
    window = Window.partitionBy("group")
    expected_df = df.select(
        "*", F.sum("n").over(window.orderBy(desc("position"))), F.sum("n").over(window)
    )
    assert_rows_equal(
        skew.with_running_totals(df, ["group"], [desc("position")], ["n"]), expected_df
    )
    totals_df = skew.with_running_totals(
        df, ["group"], [desc("position")], ["n"], after=["n"]
    )
    assert totals_df.where("n_upto + n_after = n_total").count() == 9_000
    slice_sizes_df = (
        skew.with_range_slices(df, "group", "position")
        .groupBy("group", skew.SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 9_000 / 5


@pytest.mark.parametrize(
    "query",
    [
        archive.label_index,
        archive.feature_profile_by_label,
        archive.feature_drift,
        archive.best_gini_splits,
        evaluation.threshold_sweep,
        evaluation.roc_auc,
    ],
)
def test_ordered_statistics_are_exact_across_range_slices(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, REFERENCE_SQL[query])


def test_deliveries_of_same_file_name_are_numbered_across_range_slices(spark):
    files_df = spark.range(2_000).selectExpr(
        "format_string('%04d/name.csv', id) AS path",
        "string(id % 2) AS content",
        "timestamp_ntz'2024-01-01' AS modified_at",
    )
    catalog_df = sensor_files.build_file_catalog(
        sensor_files.parse_file_names(files_df)
    ).select("path", "delivery_no", "same_content")
    assert_rows_equal(
        catalog_df,
        [(f"{n:04}/name.csv", n + 1, n % 2 == 0 if n else None) for n in range(2_000)],
    )


def test_flight_tracks_distribute_large_recordings_and_pack_regular_ones(spark):
    def make_readings_df(flight_id: int, num_readings: int, step_seconds: int):
        ts_expr = f"timestamp_ntz'2024-01-10' + make_dt_interval(0, 0, 0, id * {step_seconds}) AS ts"
        return spark.range(num_readings).selectExpr(
            f"{flight_id}L AS flight_id",
            ts_expr,
            "'QA-AAA' AS aircraft",
            DAY_EXPR,
            "1D AS value",
        )

    dense_df = make_readings_df(1, 9_000, 1)
    long_df = make_readings_df(2, 60_000, 300)
    regular_df = make_readings_df(3, 48, 300)
    duplicates_df = make_readings_df(3, 900, 0)
    readings_df = feed.kept_readings(feed.build_flight_tracks(dense_df.union(long_df)))
    partition_sizes = (
        readings_df.groupBy("flight_id", spark_partition_id())
        .count()
        .toPandas()
        .groupby("flight_id")["count"]
    )
    assert (
        partition_sizes.sum().to_dict() == {1: 8_999, 2: 59_999}
        and (partition_sizes.max() < partition_sizes.sum() / 4).all()
    )
    assert_rows_equal(
        feed.build_flight_tracks(regular_df.union(duplicates_df)).select(
            bit_count("present")
        ),
        [(12,)] * 4,
    )


@pytest.mark.parametrize(
    "query", [sensors.reading_cadence_audit, sensors.readings_without_tail]
)
def test_multi_month_recordings_with_mixed_cadences_match_sql(spark, tmp_path, query):
    rng, rows = random.Random(3), []
    for flight_id in range(20):
        ts = datetime(rng.choice([1969, 2023]), 12, 30, 23)
        for _ in range(150):
            ts += timedelta(
                seconds=rng.choice(
                    [300, 300, 300, 600, 100, 200, 1e-6, 599.999999, 3600, 900_000]
                )
            )
            value = rng.choice([None, math.nan, rng.random(), rng.random()])
            rows += [
                (flight_id, "QA-AAA", date(2024, 1, 1), ts, value, ts)
            ] * rng.choice([1, 1, 2, 5])
    input_dir = write_tables(tmp_path, sensor_readings=rng.sample(rows, len(rows)))
    assert_matches_sql(query(spark, input_dir), input_dir, REFERENCE_SQL[query])


def test_key_filter_skips_broadcast_above_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 3)
    df = spark.range(10)
    small_filter = skew.KeyFilter(spark.range(3).union(spark.range(3)))
    large_filter = skew.KeyFilter(spark.range(4))
    assert_rows_equal(small_filter.passed(df), spark.range(3))
    assert_rows_equal(small_filter.exactly(df), spark.range(3))
    assert_rows_equal(large_filter.exactly(df), spark.range(4))
    assert large_filter.passed(df) is df and "Broadcast" not in get_executed_plan(
        large_filter.exactly(df)
    )
    long_keys_df = df.selectExpr("repeat(string(id), 500) AS id")
    assert skew.KeyFilter(long_keys_df.limit(1)).passed(long_keys_df) is long_keys_df


@pytest.mark.parametrize(
    "query",
    [incremental.refresh_matrix_incrementally, scoring_queries.answer_score_requests],
)
def test_results_are_unchanged_above_broadcast_limit(
    spark, odd_dir, monkeypatch, query
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    assert_matches_sql(query(spark, odd_dir), odd_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize(
    "query",
    [
        labelled_matrix_dedup,
        hash_split,
        source_coverage,
        sensors.sensor_mean_variants,
        sensors.merge_sensor_sources,
        quality.quarantine_summary,
        quality.utilization_restatements,
        scoring_queries.request_readiness,
        monitoring.alert_episodes,
        monitoring.event_warning_lead_time,
        monitoring.model_change_impact,
        reliability.label_horizon_sweep,
        reliability.sensor_around_events,
    ],
)
def test_sensor_files_are_scanned_and_parsed_once_in_the_jvm(spark, odd_dir, query):
    plan = get_executed_plan(query(spark, odd_dir))
    parse_expr = "regexp_extract_all(cast(substr(cast(content as binary), 1,"
    assert (
        plan.count("sensor_files.parquet") == 1
        and re.sub(r"#\d+", "", plan).count(parse_expr) == 1
    )
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast", plan)


def test_matrix_scans_each_source_once(spark, odd_dir):
    data = DataFolder(spark, odd_dir)
    plan = get_executed_plan(
        matrix.build_labelled_matrix(data.usage(), data.daily_means(), data.events())
    )
    for table in ("sensor_files", "aircraft_utilization", "operation_interruptions"):
        assert plan.count(f"{table}.parquet") == 1
    assert plan.count("SortMergeJoin") == 2


def test_request_scoring_filters_files_and_utilization_before_shuffle(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("wearwatch.jobs.scoring.write_table", lambda df, _location: df)
    plan = get_executed_plan(scoring_queries.answer_score_requests(spark, odd_dir))
    for table in ("sensor_files", "aircraft_utilization"):
        pre_shuffle_plan = plan.partition(f"{table}.parquet")[0].rpartition(
            "Exchange hashpartitioning"
        )[2]
        assert re.search("BroadcastHashJoin .* LeftSemi", pre_shuffle_plan)


def test_sensor_file_read_skips_shuffle_with_enough_input_partitions(spark, sample_dir):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert "Exchange" not in get_executed_plan(
            SENSOR_FILES.read(spark, SENSOR_FILES.located_in(sample_dir))
        )


def test_event_scan_pushes_down_filters_and_prunes_remark_column(spark, sample_dir):
    plan = get_executed_plan(DataFolder(spark, sample_dir).label_window())
    assert (
        "EqualTo(subsystem,3453)" in plan and "In(kind" in plan and "remark" not in plan
    )


def test_daily_ranking_applies_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_executed_plan(scoring_queries.daily_risk_ranking(spark, odd_dir)),
    )
