"""Tests for the matrix jobs: build rules on hand-computed cases, outputs and the monthly backfill."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.odd_fleet import EARLY, make_flight_file, usage, write_tables
from tests.support import Stop, assert_matches_sql, assert_rows_equal, stop
from wearwatch.domain import LabelRule
from wearwatch.jobs.matrix import MatrixOptions, backfill_matrix, build_matrix
from wearwatch.plans import matrix_sql
from wearwatch.sources.outputs import resolve_current_folder, read_table
from wearwatch.sources.store import Store
from wearwatch.sources.tables import FleetSources

DAY = date(2024, 1, 10)


@pytest.fixture(scope="module")
def two_events(tmp_path_factory) -> FleetSources:
    """Create sources for one aircraft with two flights a day at offsets -7 to 2 from ``DAY`` and events at 0 and 1."""
    days = [DAY + timedelta(days=offset) for offset in range(-7, 3)]
    input_dir = write_tables(
        tmp_path_factory.mktemp("two-events"),
        sensor_files=[make_flight_file("QA-AAA", day, 1.5, 2.5, 99) for day in days]
        + [make_flight_file("QA-AAA", day, 8, 79, number=2) for day in days],
        aircraft_utilization=[usage("QA-AAA", day) for day in days],
        operation_interruptions=[
            (n, "QA-AAA", datetime(2024, 1, 10 + n), "3453", "Delay", EARLY)
            for n in (0, 1)
        ],
    )
    return FleetSources.in_folder(input_dir)


def offsets(matrix_df, label):
    return sorted(
        (row.day - DAY).days for row in matrix_df.collect() if row.label == label
    )


def read_csv_lines(spark, location):
    lines_per_file = [
        path.read_text().splitlines()
        for path in Path(resolve_current_folder(spark, location)).glob("*.csv")
    ]
    assert {lines[0] for lines in lines_per_file} == {"FH,FC,DM,SensorAVG,Label"}
    return sorted(line for lines in lines_per_file for line in lines[1:])


def test_matrix_repeats_day_for_each_event_in_label_horizon(spark, two_events, out):
    matrix_df = build_matrix(spark, two_events, out)
    assert offsets(matrix_df, "NoMaintenance") == [-7, 2]
    assert offsets(matrix_df, "Maintenance") == sorted([*range(-6, 1), *range(-5, 2)])
    # The mean of 1.5, 2.5 and 8: each file's last reading is dropped, and the rest are pooled, not averaged per file.
    assert (
        read_csv_lines(spark, f"{out}/csv")
        == ["2.5,2,10,4.0,Maintenance"] * 14 + ["2.5,2,10,4.0,NoMaintenance"] * 2
    )


def test_rerun_with_different_options_overwrites_matrix(spark, two_events, out):
    build_matrix(spark, two_events, out)
    options = MatrixOptions(LabelRule(horizon_days=2), drop_tail=False, distinct=True)
    assert offsets(build_matrix(spark, two_events, out, options), "Maintenance") == [
        -1,
        0,
        1,
    ]
    assert (
        read_csv_lines(spark, f"{out}/csv")
        == ["2.5,2,10,38.0,Maintenance"] * 3 + ["2.5,2,10,38.0,NoMaintenance"] * 7
    )


def test_rejected_records_are_quarantined_with_reason(spark, odd_sources, out):
    build_matrix(spark, odd_sources, out)
    quarantine_df = read_table(spark, f"{out}/quarantine/sensor_files")
    rejected_file_counts = {"bad_name": 7, "too_short": 4}
    rejected_line_counts = {
        "bad_value": 11,
        "blank_line": 1,
        "repeated_header": 1,
        "too_few_fields": 1,
    }
    assert_rows_equal(
        quarantine_df.groupBy("reason").count(),
        (rejected_file_counts | rejected_line_counts).items(),
    )
    assert read_table(spark, f"{out}/quarantine/utilization").count() == 7
    assert read_table(spark, f"{out}/quarantine/interruptions").count() == 2


def test_label_rule_rejects_zero_day_horizon():
    with pytest.raises(ValueError, match="horizon_days"):
        LabelRule(horizon_days=0)


def test_interrupted_backfill_resumes_and_skips_completed_months(
    spark, odd_dir, odd_sources, out, monkeypatch
):
    committed_files = set(
        backfill_matrix(
            spark, odd_sources, out, last=date(2024, 2, 1), months_per_pass=1
        ).inputFiles()
    )
    assert {Path(path).parent.name for path in committed_files} == {
        "period=1969-01-01",
        "period=2024-02-01",
    }
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Store, "commit", stop)
        backfill_matrix(spark, odd_sources, out)

    matrix_df = backfill_matrix(spark, odd_sources, out)
    assert committed_files < set(matrix_df.inputFiles())
    assert_matches_sql(matrix_df, odd_dir, matrix_sql.LABELLED_MATRIX)

    rewritten_df = backfill_matrix(
        spark, odd_sources, out, date(2024, 2, 15), date(2024, 2, 15), rewrite=True
    )
    assert {
        Path(path).parent.name
        for path in committed_files - set(rewritten_df.inputFiles())
    } == {"period=2024-02-01"}
    assert_matches_sql(rewritten_df, odd_dir, matrix_sql.LABELLED_MATRIX)
