"""Tests for the input, request and score reports, using small datasets with hand-computed results."""

from datetime import date, datetime

import pytest

from tests.odd_fleet import TABLES, make_flight_file, usage, write_tables
from tests.support import assert_rows_equal
from wearwatch.plans import evaluation, matrix, quality, reliability, scoring

AIRCRAFT_ID = "QA-AAA"


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def noon(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month, 12)


def make_interruption(
    event_id: int,
    start_day: int,
    reported: int = 31,
    aircraft: str | None = AIRCRAFT_ID,
    kind: str = "Delay",
) -> tuple:
    return event_id, aircraft, noon(start_day), "3453", kind, noon(reported)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on tables containing only the given rows and the saved trees."""
    empty_tables = {name: [] for name in TABLES if name != "tree_nodes"}
    return lambda query, **tables: query(
        spark, write_tables(tmp_path, **empty_tables | tables)
    )


def test_requested_utilization(run):
    result_df = run(
        scoring.requested_utilization,
        aircraft_utilization=[
            usage(AIRCRAFT_ID, day(1)),
            usage(AIRCRAFT_ID, day(1), hours=3.0),
            usage(AIRCRAFT_ID, day(2)),
        ],
        score_requests=[
            (1, AIRCRAFT_ID, "010124", noon(9)),
            (2, AIRCRAFT_ID, "010124", noon(9)),
            (3, "qa-aaa", "020124", noon(9)),
        ],
    )
    assert_rows_equal(
        result_df,
        [(AIRCRAFT_ID, day(1), 2.5, 2, 10, 2), (AIRCRAFT_ID, day(1), 3.0, 2, 10, 2)],
    )


def test_request_readiness(run):
    result_df = run(
        scoring.request_readiness,
        aircraft_utilization=[
            usage(AIRCRAFT_ID, day(1), loaded=noon(3)),
            usage(AIRCRAFT_ID, day(1), loaded=noon(9)),
        ],
        sensor_files=[make_flight_file(AIRCRAFT_ID, day(1), 40, 0, landed=noon(5))],
        score_requests=[
            *((n, AIRCRAFT_ID, "010124", noon(n)) for n in (2, 3, 5)),
            (6, AIRCRAFT_ID, "320124", noon(6)),
        ],
    )
    assert_rows_equal(
        result_df.select("request_id", "status_when_asked", "answerable_at"),
        [
            (2, "no_utilization", noon(5)),
            (3, "no_sensor", noon(5)),
            (5, "ok", noon(5)),
            (6, "bad_day", None),
        ],
    )


def test_split_leakage(run):
    result_df = run(
        matrix.split_leakage,
        aircraft_utilization=[usage(AIRCRAFT_ID, day(n)) for n in (1, 3, 20)],
        sensor_files=[make_flight_file(AIRCRAFT_ID, day(n), 40, 0) for n in (1, 3, 20)],
        operation_interruptions=[make_interruption(1, 2), make_interruption(2, 3)],
    )
    # Day 1 has two identical rows; for each, its duplicate is in the training set with probability 0.7.
    assert_rows_equal(
        result_df, [("Maintenance", 3, 2, 2 * 0.7 / 3), ("NoMaintenance", 1, 1, 0.0)]
    )


def test_quarantine_summary(run):
    result_df = run(
        quality.quarantine_summary,
        sensor_files=[
            ("x.txt", "", noon(1)),
            make_flight_file(AIRCRAFT_ID, day(1), 40),
            make_flight_file(AIRCRAFT_ID, day(2), "", "?", 4, 0),
        ],
        aircraft_utilization=[
            usage(AIRCRAFT_ID, None),
            usage(AIRCRAFT_ID, None),
            usage(AIRCRAFT_ID, day(1)),
        ],
        operation_interruptions=[
            make_interruption(1, 2, aircraft=None),
            make_interruption(2, 2, aircraft=None, kind="Inspection"),
        ],
        archived_matrix=[
            (1, "1", "1", "1", "40", "maybe"),
            (2, "1", "1", "1", "40", "Maintenance"),
        ],
    )
    assert_rows_equal(
        result_df,
        [
            ("sensor_files", "bad_name", 1),
            ("sensor_files", "too_short", 1),
            ("sensor_files", "bad_value", 2),
            ("utilization", "missing_timeid", 2),
            ("events", "missing_registration", 1),
            ("archived_matrix", "bad_label", 1),
        ],
    )


def test_arrival_lags(run):
    result_df = run(
        quality.arrival_lags,
        sensor_files=[
            make_flight_file(
                AIRCRAFT_ID, day(1), 40, 0, number=n, landed=noon(2 if n else 9)
            )
            for n in range(4)
        ],
        aircraft_utilization=[usage(AIRCRAFT_ID, day(5), loaded=noon(5))],
        operation_interruptions=[make_interruption(1, 10, reported=12)],
    )
    label_lags = [
        ("labels", 2 + days_before, 1, (days_before + 1) / 7)
        for days_before in range(7)
    ]
    file_lags = [("sensor_files", 1, 3, 0.75), ("sensor_files", 8, 1, 1.0)]
    assert_rows_equal(
        result_df,
        [*file_lags, ("utilization", 0, 1, 1.0), ("events", 2, 1, 1.0), *label_lags],
    )


def test_misspelt_registrations(run):
    misspellings = [
        "QAAAA",
        "QA AAA",
        "QA−AAA",
        "QA-AAA ",
        "qa-aaa",
        " QA–AAA",
        "Q-AAAA",
    ]
    registrations = [
        *misspellings,
        "QAAAA",
        AIRCRAFT_ID,
        "QA-AAB",
        "QA-AAA1",
        "qb-bbb",
        "-",
        "",
        None,
    ]
    result_df = run(
        quality.misspelt_registrations,
        sensor_files=[
            make_flight_file(AIRCRAFT_ID, day(1), 40, 0),
            ("x.txt", "", noon(1)),
        ],
        score_requests=[
            (request_id, aircraft, "010124", noon(2))
            for request_id, aircraft in enumerate(registrations)
        ],
    )
    assert_rows_equal(
        result_df,
        [
            ("requests", spelling, AIRCRAFT_ID, 2 if spelling == "QAAAA" else 1)
            for spelling in misspellings
        ],
    )


def test_duplicate_incidents(run):
    reports = [
        make_interruption(4, 2),
        make_interruption(9, 2, reported=5),
        make_interruption(5, 2, kind="Safety"),
        make_interruption(6, 3),
    ]
    assert_rows_equal(
        run(quality.duplicate_incidents, operation_interruptions=reports),
        [(AIRCRAFT_ID, noon(2), "Delay", 2, 4, 9)],
    )


def test_utilization_restatements(run):
    delays_by_day = {
        1: ["10", "90"],
        2: ["10", "20", "20"],
        3: ["10", "10"],
        4: ["10", "90"],
    }
    result_df = run(
        quality.utilization_restatements,
        aircraft_utilization=[
            usage(AIRCRAFT_ID, day(n), delay=delay)
            for n, delays in delays_by_day.items()
            for delay in delays
        ],
        sensor_files=[make_flight_file(AIRCRAFT_ID, day(n), 30, 0) for n in (1, 2, 3)],
    )
    # With a low sensor mean, the tree raises an alarm for delays of 67 minutes or more.
    changes = [(1, 90, True), (2, 20, False), (4, 90, None)]
    assert_rows_equal(
        result_df,
        [
            (AIRCRAFT_ID, day(n), 2, 2.5, 2.5, 2, 2, 10, max_delay, changed)
            for n, max_delay, changed in changes
        ],
    )


def test_suspect_flight_files(run):
    sensor_values = [15, 16, 40, 40, 40, 100, 101]
    files = [
        make_flight_file(AIRCRAFT_ID, day(n), value, 0)
        for n, value in enumerate(sensor_values, start=1)
    ]
    assert_rows_equal(
        run(quality.suspect_flight_files, sensor_files=files),
        [
            (files[0][0], AIRCRAFT_ID, day(1), 15.0, 40.0, "too_low"),
            (files[6][0], AIRCRAFT_ID, day(7), 101.0, 40.0, "too_high"),
        ],
    )


def test_fault_free_survival(run):
    result_df = run(
        reliability.fault_free_survival,
        operation_interruptions=[
            make_interruption(1, 1),
            make_interruption(2, 3),
            make_interruption(3, 3),
            make_interruption(4, 13),
        ],
        aircraft_utilization=[usage(AIRCRAFT_ID, day(18))],
    )
    # The fault-free intervals last 2 and 10 days, and a final one is right-censored after 5 days.
    assert_rows_equal(
        result_df,
        [
            ("3453", 2, 1, 0, 3, 2 / 3),
            ("3453", 5, 0, 1, 2, 2 / 3),
            ("3453", 10, 1, 0, 1, 0.0),
        ],
    )


def test_cheapest_alarm_threshold(run):
    informative_pairs = [
        (1, 1.0, 1.0, 0.9),
        (1, 0.0, 1.0, 0.6),
        (1, 1.0, 0.0, 0.4),
        (1, 0.0, 0.0, 0.1),
    ]
    constant_score_pairs = [(2, 1.0, 0.0, 0.5), *[(2, 0.0, 0.0, 0.5)] * 6]
    result_df = run(
        evaluation.cheapest_alarm_threshold,
        evaluation_pairs=informative_pairs + constant_score_pairs,
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 0.4, 0, 1, 1),
        (2, None, 1, 0, 5),
    ]


def test_score_calibration(run):
    pairs = [
        (1, 0.0, 0.0, 0.0),
        (1, 1.0, 0.0, 0.08),
        (1, 1.0, 1.0, 0.9),
        (1, 1.0, 1.0, 1.0),
        (1, 2.0, 1.0, 0.5),
    ]
    assert_rows_equal(
        run(evaluation.score_calibration, evaluation_pairs=pairs),
        [(1, 0, 2, 0.04, 0.5), (1, 9, 2, 0.95, 1.0)],
    )
