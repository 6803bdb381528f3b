"""Tests for incremental table updates with replayed, interrupted and out-of-order batches."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, expr

from tests import odd_fleet
from tests.odd_fleet import LATE, make_flight_file, usage, write_tables
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_rows_equal,
    count_written_rows,
    stop,
)
from wearwatch.domain import LabelRule
from wearwatch.errors import UsageError
from wearwatch.jobs import merges
from wearwatch.jobs.incremental import (
    REJECTED_UTILIZATION,
    refresh_matrix,
    upsert_daily_means,
    upsert_utilization,
    retract_files,
)
from wearwatch.jobs.matrix import MATRIX
from wearwatch.operators import sensor_files
from wearwatch.plans import incremental_sql, matrix_sql, scoring_sql, sensors_sql
from wearwatch.sources.progress import arrived_before, read_incremental
from wearwatch.sources.scratch import create_small_dataframe
from wearwatch.sources.store import Store
from wearwatch.sources.tables import SENSOR_FILES, TREE_NODES, UTILIZATION, FleetSources
from wearwatch.sources.walk import FileTree


def test_daily_means_upsert_is_atomic_and_deduplicates_batches(
    spark, odd_dir, odd_sources, out, monkeypatch
):
    store = Store(spark, out, period="day")
    files_df = SENSOR_FILES.read(spark, odd_sources.sensor_files)
    early_df = files_df.where(arrived_before("modified_at", LATE))
    initial_rows = upsert_daily_means(store, early_df.unionByName(early_df)).collect()
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Store, "commit", stop)
        upsert_daily_means(store, files_df)
    assert_rows_equal(merges.read_daily_means(store.latest()), initial_rows)

    means_df = upsert_daily_means(store, files_df)
    assert_matches_sql(
        means_df.drop("inserted_in", "updated_in"),
        odd_dir,
        sensors_sql.SENSOR_DAILY_MEAN,
    )
    redelivered_df = files_df.withColumn(
        "modified_at", expr("modified_at + INTERVAL 90 DAYS")
    )
    assert (
        upsert_daily_means(store, redelivered_df).inputFiles() == means_df.inputFiles()
    )
    rejected_df = sensor_files.get_rejected_records(
        sensor_files.inspect_files(sensor_files.parse_file_names(files_df))
    )
    assert_rows_equal(store.latest().read(merges.REJECTED_FILES), rejected_df)


def test_utilization_upsert_keeps_latest_record_regardless_of_batch_order(
    spark, odd_dir, odd_sources, out
):
    store = Store(spark, out)
    utilization_df = UTILIZATION.read(spark, odd_sources.utilization, "loaded_at")
    is_early = arrived_before("loaded_at", LATE)
    for batch_filter in (~is_early, is_early, ~is_early):
        latest_df = upsert_utilization(store, utilization_df.where(batch_filter))
    assert_matches_sql(latest_df, odd_dir, incremental_sql.LATEST_UTILIZATION)
    assert store.latest().read(REJECTED_UTILIZATION).count() == 7


def test_refresh_is_atomic_and_idempotent(
    spark, odd_dir, odd_sources, out, monkeypatch
):
    store = Store(spark, out, period="week")
    initial_rows = refresh_matrix(store, odd_sources, until=LATE).collect()
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(merges.StoredDays, "replace", stop)
        refresh_matrix(store, odd_sources)
    assert_rows_equal(store.latest().read(MATRIX), initial_rows)
    assert set(store.latest().notes["latest_arrival"].values()) == {
        str(odd_fleet.EARLY)
    }

    for _ in range(2):
        assert_matches_sql(
            refresh_matrix(store, odd_sources), odd_dir, matrix_sql.DISTINCT_MATRIX
        )


def test_report_at_high_watermark_updates_labels(spark, odd_sources, tmp_path, out):
    store = Store(spark, out)
    is_target_day = col("day") == date(1969, 1, 1)
    assert (
        refresh_matrix(store, odd_sources).where(is_target_day).first().label
        == "NoMaintenance"
    )
    report = (1, "QB-BBB", datetime(1969, 1, 7), "3453", "Safety", LATE)
    updated_dir = write_tables(
        tmp_path,
        operation_interruptions=[*odd_fleet.TABLES["operation_interruptions"], report],
    )
    assert (
        refresh_matrix(store, FleetSources.in_folder(updated_dir))
        .where(is_target_day)
        .first()
        .label
        == "Maintenance"
    )


def test_future_timestamp_does_not_skip_later_arrivals(spark, odd_dir, tmp_path, out):
    interruptions = odd_fleet.TABLES["operation_interruptions"]
    future_report = (1, "QZ-ZZZ", LATE, "3453", "Safety", datetime(2999, 1, 1))
    for name, reports in {
        "first": [future_report],
        "later": [future_report, *interruptions],
    }.items():
        sources = FleetSources.in_folder(
            write_tables(tmp_path / name, operation_interruptions=reports)
        )
        matrix_df = refresh_matrix(Store(spark, out), sources)
    assert_matches_sql(matrix_df, odd_dir, matrix_sql.DISTINCT_MATRIX)


def test_refresh_rejects_changed_label_rule(spark, odd_sources, out):
    refresh_matrix(Store(spark, out), odd_sources, until=datetime(2000, 1, 1))
    with pytest.raises(UsageError, match='built for .*"horizon_days": 7'):
        refresh_matrix(Store(spark, out), odd_sources, rule=LabelRule(horizon_days=14))


def test_refresh_includes_backdated_rows(spark, tmp_path, out):
    store = Store(spark, out)
    day = date(2023, 5, 5)
    backdated_ts = datetime(2001, 1, 1)
    input_dir = write_tables(tmp_path / "tables")
    refresh_matrix(store, FleetSources.in_folder(input_dir))
    backdated_rows = {
        "sensor_files": make_flight_file("QN-NEW", day, 50, 0, landed=backdated_ts),
        "aircraft_utilization": usage("QN-NEW", day, loaded=backdated_ts),
        "operation_interruptions": (
            1,
            "QN-NEW",
            datetime(2023, 5, 6),
            "3453",
            "Delay",
            backdated_ts,
        ),
    }
    write_tables(
        tmp_path / "tables",
        **{
            name: [*odd_fleet.TABLES[name], row] for name, row in backdated_rows.items()
        },
    )
    matrix_df = refresh_matrix(store, FleetSources.in_folder(input_dir))
    assert_rows_equal(
        matrix_df.where("aircraft = 'QN-NEW'"),
        [("QN-NEW", day, 2.5, 2, 10, 50.0, "Maintenance")],
    )
    assert_matches_sql(matrix_df, input_dir, matrix_sql.DISTINCT_MATRIX)


def test_incremental_read_returns_each_row_exactly_once(
    spark, odd_sources, tmp_path, out
):
    store = Store(spark, out)

    def read_new_paths(source, until=None) -> list[str]:
        return [
            row.path
            for row in read_incremental(
                store, SENSOR_FILES, source, "modified_at", until
            ).collect()
        ]

    early_paths, late_paths, rerun_paths = (
        read_new_paths(odd_sources.sensor_files, until) for until in (LATE, None, None)
    )
    assert early_paths and late_paths and not rerun_paths
    assert sorted(early_paths + late_paths) == sorted(
        path for path, *_ in odd_fleet.TABLES["sensor_files"]
    )
    (tmp_path / "a tree").mkdir()
    for name in ("first.csv", "second 100%.csv"):
        (tmp_path / "a tree" / name).write_text("text")
        assert read_new_paths(FileTree(f"{tmp_path}/a tree")) == [name]


def test_single_file_upsert_into_large_store_writes_two_rows(spark, sample_dir, out):
    store = Store(spark, out)
    files_df = SENSOR_FILES.read(spark, SENSOR_FILES.located_in(sample_dir))
    old_row = upsert_daily_means(store, files_df).first()
    initial_count = count_written_rows(out)
    new_file = dict(
        zip(
            files_df.columns,
            make_flight_file(old_row.aircraft, old_row.day, 50, 0, folder="new"),
            strict=True,
        )
    )
    means_df = upsert_daily_means(
        store, create_small_dataframe(spark, [new_file], files_df.schema.toDDL())
    )
    assert initial_count > 2000 and count_written_rows(out) == initial_count + 2
    assert_rows_equal(
        means_df.where("updated_in = 2").select("aircraft", "day", "readings"),
        [(*old_row[:2], old_row.readings + 1)],
    )


def test_quarantine_counts_duplicates_but_not_replays(spark, tmp_path, out):
    invalid_row = usage("QA-AAA", None)
    input_dir = write_tables(
        tmp_path,
        aircraft_utilization=[
            invalid_row,
            invalid_row,
            invalid_row,
            usage(None, date(2024, 1, 1)),
        ],
    )
    store = Store(spark, out)
    utilization_df = UTILIZATION.read(
        spark, UTILIZATION.located_in(input_dir), "loaded_at"
    )
    for _ in range(2):
        upsert_utilization(store, utilization_df)
    quarantine_df = store.latest().read(REJECTED_UTILIZATION).select("reason", "copies")
    assert_rows_equal(quarantine_df, [("missing_timeid", 3), ("missing_aircraftid", 1)])


def test_retracted_files_are_removed_and_not_reingested(
    spark, odd_dir, tmp_path, out, monkeypatch
):
    outlier_file = make_flight_file(
        "QA-AAA", date(2024, 2, 27), 1e300, 0, folder="failing"
    )
    new_day_file = make_flight_file("QA-AAA", date(2024, 3, 2), 70, 0, folder="failing")
    late_file = make_flight_file("QA-AAA", date(2024, 3, 1), 1, 0, folder="failing")
    files = odd_fleet.TABLES["sensor_files"]
    store = Store(spark, out)
    sources = FleetSources.in_folder(
        write_tables(
            tmp_path / "tables", sensor_files=[*files, outlier_file, new_day_file]
        )
    )
    initial_rows = refresh_matrix(
        store, sources, model_location=TREE_NODES.located_in(odd_dir)
    ).collect()

    paths_df = create_small_dataframe(
        spark,
        [{"path": file[0]} for file in (outlier_file, new_day_file, late_file)],
        "path string",
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Store, "commit", stop)
        retract_files(store, paths_df)
    assert_rows_equal(store.latest().read(MATRIX), initial_rows)
    retract_files(store, paths_df)
    write_tables(
        tmp_path / "tables",
        sensor_files=[*files, outlier_file, new_day_file, late_file],
    )
    assert_matches_sql(
        refresh_matrix(store, sources), odd_dir, matrix_sql.DISTINCT_MATRIX
    )
    assert_matches_sql(
        store.latest().read(merges.SCORES), odd_dir, scoring_sql.FLEET_DAY_SCORES
    )
    means_df = merges.read_daily_means(store.latest()).drop("inserted_in", "updated_in")
    assert_matches_sql(means_df, odd_dir, sensors_sql.SENSOR_DAILY_MEAN)
