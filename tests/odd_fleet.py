"""A small fleet dataset of edge cases. All data is synthetic, including the corrupted text."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_TIME = pa.timestamp("us")
_DAY = pa.date32()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()

SCHEMAS = {
    "sensor_files": {"path": _TEXT, "content": _TEXT, "modified_at": _TIME},
    "sensor_readings": {
        "flight_id": _LONG,
        "aircraft": _TEXT,
        "flight_day": _DAY,
        "ts": _TIME,
        "value": _DOUBLE,
        "received_at": _TIME,
    },
    "aircraft_utilization": {
        "aircraftid": _TEXT,
        "timeid": _DAY,
        "flighthours": _DOUBLE,
        "flightcycles": _INT,
        "delayedminutes": pa.decimal128(7, 2),
        "loaded_at": _TIME,
    },
    "operation_interruptions": {
        "interruption_id": _LONG,
        "aircraftregistration": _TEXT,
        "starttime": _TIME,
        "subsystem": _TEXT,
        "kind": _TEXT,
        "reported_at": _TIME,
    },
    "score_requests": {
        "request_id": _LONG,
        "aircraft": _TEXT,
        "day_text": _TEXT,
        "requested_at": _TIME,
    },
    "archived_matrix": {
        "row_id": _LONG,
        "fh": _TEXT,
        "fc": _TEXT,
        "dm": _TEXT,
        "sensoravg": _TEXT,
        "label": _TEXT,
    },
    "evaluation_pairs": {
        "run_id": _LONG,
        "label": _DOUBLE,
        "prediction": _DOUBLE,
        "probability": _DOUBLE,
    },
    "tree_nodes": {
        "model_id": _LONG,
        "node_no": _INT,
        "left_child": _INT,
        "right_child": _INT,
        "feature_index": _INT,
        "threshold": _DOUBLE,
        "prediction": _DOUBLE,
        "class_counts": pa.list_(_LONG),
    },
}

EARLY = datetime(2024, 2, 29, 23, 59, 59, 999999)
LATE = datetime(2024, 3, 1)
HEADER = "date;series;value"


def make_flight_csv(*values, ending: str = "\n") -> str:
    """Build sensor CSV content with one reading per value."""
    start = datetime(2024, 2, 27, 23, 50)
    lines = [
        f"{start + timedelta(minutes=5 * n)}.250;eventData;{value}"
        for n, value in enumerate(values)
    ]
    return ending.join([HEADER, *lines, ""])


def make_flight_file(
    aircraft: str, day: date, *values, folder: str = "a", number: int = 1, landed=EARLY
) -> tuple:
    """Build a sensor_files row with a valid file name."""
    return (
        f"{folder}/{day:%d%m%y}-AMS-OSL-{number:04d}-{aircraft}.csv",
        make_flight_csv(*values),
        landed,
    )


def usage(aircraft, day, hours=2.5, cycles=2, delay="10", loaded=EARLY) -> tuple:
    """Build an aircraft_utilization row."""
    return (
        aircraft,
        day,
        hours,
        cycles,
        None if delay is None else Decimal(delay),
        loaded,
    )


def write_table(path: Path, table: str, rows: list[tuple]) -> str:
    """Atomically write rows to a single Parquet file using the input table's schema."""
    columns = SCHEMAS[table]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), temp_path)
    return str(temp_path.replace(path))


def write_tables(folder: Path, **overrides: list[tuple]) -> str:
    """Write all input tables to a directory. Keyword arguments override a table's default rows."""
    for table, rows in (TABLES | overrides).items():
        write_table(folder / f"{table}.parquet", table, rows)
    return str(folder)


def _feb_date(day: int) -> date:
    return date(2024, 1, 31) + timedelta(days=day)


def _sensor_files() -> list[tuple]:
    dirty_values = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "n/a",
        "3,5",
        "1d",
        "0x1p3",
        "\x017",
        "٣",
        " 4.5\t",
        "+.5e1",
        "6.",
    ]
    dirty_lines = [
        HEADER,
        "",
        "short;line",
        "2024-02-30 10:00:00.000;eventData;8",
        "2024-03-10 02:30:00.000;selfTest;9;extra;fields",
        "2024-02-27 24:00:00.000;;10",
        "2024-02-27T10:00:00.000;eventData;11",
        "2024-02-27 10:00:00.5;eventData;12",
    ]
    invalid_paths = [
        "a/300224-AMS-OSL-0001-QA-AAA.csv",
        "a/270224-ams-osl-0001-qa-aaa.csv",
        "a/old-270224-AMS-OSL-0001-QA-AAA.csv",
        "a/270224-AMS-OSL-0001-QA-AAA.csv.tmp",
        "b/270224-AMS-OSL-0001-QA-AAA.csv.tmp",
        "a/270224-AMS-OSL-0001-QA-AAA.csv\n",
        "notes.txt",
    ]
    alert_levels_by_day = {1: 60, 2: 61, 9: 62, 17: 63, 18: 20, 19: 64, 20: 64}
    return [
        make_flight_file("QA-AAA", _feb_date(27), 1.5, 2.5, 99),
        make_flight_file("QA-AAA", _feb_date(27), 8, 77, number=2),
        make_flight_file("QA-AAA", _feb_date(28), 60, 62, 0),
        make_flight_file("QA-AAA", _feb_date(28), 60, 62, 0, folder="b"),
        make_flight_file(
            "QA-AAA", _feb_date(28), 1, 1, 1, 1, 0, folder="deep/é r%20", landed=LATE
        ),
        make_flight_file("QA-AAA", _feb_date(29), 70, 0),
        make_flight_file("QA-AAA", _feb_date(29), 71, folder="b", landed=LATE),
        make_flight_file("QA-AAA", _feb_date(30), 40.1, 0, landed=LATE),
        make_flight_file("QA-AAA", _feb_date(39), 55, 0, landed=LATE),
        make_flight_file("QB-BBB", _feb_date(27), *dirty_values, 0),
        make_flight_file("QB-BBB", _feb_date(26), "n/a", 5),
        make_flight_file("QB-BBB", date(1969, 1, 1), 1, 2),
        make_flight_file("QB-BBB", date(2068, 12, 31), 3, 4),
        (
            "a/280224-AMS-OSL-0001-QB-BBB.csv",
            "\n".join([HEADER, *dirty_lines, "cut;off;13", "cut;off;14"]),
            EARLY,
        ),
        (
            "a/290224-AMS-OSL-0001-QB-BBB.csv",
            "\ufeff" + make_flight_csv(50, 52, 0, ending="\r\n"),
            EARLY,
        ),
        ("a/290224-AMS-OSL-0002-QB-BBB.csv", "no;header;1\nx;y;51\nx;y;3\n", EARLY),
        ("a/290224-AMS-OSL-0003-QB-BBB.csv", "", EARLY),
        ("a/290224-AMS-OSL-0004-QB-BBB.csv", make_flight_csv(), EARLY),
        ("290224-AMS-OSL-0005-QB-BBB.csv", "one;piece;7", EARLY),
        *((path, make_flight_csv(1, "bad", 3), EARLY) for path in invalid_paths),
        *(
            make_flight_file("QC-CCC", _feb_date(day), level, 0)
            for day, level in alert_levels_by_day.items()
        ),
    ]


def _sensor_readings() -> list[tuple]:
    def make_rows(
        flight_id, aircraft, day, start, readings, delay=timedelta(minutes=1)
    ):
        timestamped = (
            (start + timedelta(seconds=offset), value)
            for offset, value in readings.items()
        )
        return [
            (flight_id, aircraft, day, ts, value, ts + delay)
            for ts, value in timestamped
        ]

    before_midnight = datetime(2024, 2, 27, 23, 50)
    # DST starts in New York on this day: clocks skip from 02:00 to 03:00.
    before_dst = datetime(2024, 3, 10, 1, 55)
    base_rows = make_rows(
        1,
        "QA-AAA",
        _feb_date(27),
        before_midnight,
        {0: 30.0, 300: 32.0, 600: None, 900: 34.0, 1200: 1e300},
    )
    return [
        *base_rows,
        *base_rows[::2],
        base_rows[0],
        *make_rows(
            2,
            "QA-AAA",
            _feb_date(39),
            before_dst,
            {0: 40.0, 300: 41.0, 900: 42.0, 1499.9996: 43.0, 9000: math.nan},
        ),
        *make_rows(
            3,
            "QA-AAA",
            _feb_date(32),
            before_midnight,
            {0: 0.0, 300: math.inf, 600: 5.0},
            timedelta(hours=2),
        ),
        *make_rows(
            4,
            "QA-AAA",
            _feb_date(31),
            before_midnight,
            {1: 20.0, 301: 21.0},
            timedelta(hours=2, microseconds=1),
        ),
        *make_rows(
            5,
            "QB-BBB",
            _feb_date(29),
            before_midnight,
            {0: 50.0},
            timedelta(minutes=-5),
        ),
        *make_rows(6, "qb-bbb", _feb_date(29), before_midnight, {0: 1.0, 300: 2.0}),
        *make_rows(
            6,
            "QB-BBB",
            _feb_date(29),
            before_midnight,
            {600: 3.0, 900: 4.0, 1200: -math.inf},
        ),
        *make_rows(6, None, _feb_date(29), before_midnight, {1500: 5.0}),
        *make_rows(6, "QB-BBB", None, before_midnight, {1800: 6.0}, timedelta(days=30)),
        *make_rows(7, "", _feb_date(29), before_midnight, {0: 7.0, 300: 8.0}),
    ]


def _utilization() -> list[tuple]:
    return [
        usage("QA-AAA", _feb_date(27)),
        usage("QA-AAA", _feb_date(27)),
        usage("QA-AAA", _feb_date(27), delay="99.99", loaded=LATE),
        usage("QA-AAA", _feb_date(28), delay="-3.75"),
        usage("QA-AAA", _feb_date(28), hours=None, loaded=LATE),
        usage("QA-AAA", _feb_date(29), hours=1.0, cycles=9),
        usage("QA-AAA", _feb_date(29), hours=30.0, cycles=1),
        usage("QA-AAA", _feb_date(30), loaded=LATE),
        usage("QA-AAA", _feb_date(31), hours=0.0, cycles=0, delay="0", loaded=LATE),
        usage("QA-AAA", _feb_date(32), loaded=LATE),
        usage("QB-BBB", _feb_date(26)),
        usage("QB-BBB", _feb_date(27), hours=1e300),
        usage("QB-BBB", _feb_date(28), hours=math.nan),
        usage("QB-BBB", _feb_date(28), hours=math.inf),
        usage("QB-BBB", _feb_date(28), cycles=None),
        usage("QB-BBB", _feb_date(28), delay=None),
        usage("QB-BBB", _feb_date(29), loaded=LATE),
        usage("QB-BBB", date(1969, 1, 1)),
        usage("QB-BBB ", _feb_date(29)),
        usage("qb-bbb", _feb_date(29)),
        usage(None, _feb_date(29)),
        usage("QB-BBB", None),
        *(usage("QC-CCC", _feb_date(day), delay=str(day)) for day in range(1, 22)),
    ]


def _interruptions() -> list[tuple]:
    noon = datetime(2024, 2, 29, 12)
    entries = [
        ("QA-AAA", datetime(2024, 2, 28, 23, 59, 59, 999999), "3453", "Safety", EARLY),
        ("QA-AAA", datetime(2024, 2, 28), "3453", "Delay", EARLY),
        ("QA-AAA", datetime(2024, 3, 6), "3453", "AircraftOnGround", LATE),
        ("QA-AAA", datetime(2024, 3, 10, 2, 30), "3453", "Delay", LATE),
        ("QC-CCC", datetime(2024, 2, 15, 8), "3453", "Delay", LATE),
        ("QC-CCC", datetime(2024, 2, 23, 8), "3453", "Safety", EARLY),
        *[("QD-DDD", datetime(2025, 1, 1), "3453", "Safety", LATE)] * 2,
        ("QB-BBB", noon, "3453 ", "Delay", EARLY),
        ("QB-BBB", noon, "03453", "AircraftOnGround", EARLY),
        ("QB-BBB", noon, "3453", "DELAY", EARLY),
        ("QB-BBB", noon, "3453", "Inspection", EARLY),
        ("QB-BBB", noon, None, "Delay", EARLY),
        ("QB-BBB", noon, "3453", None, EARLY),
        ("qb-bbb", noon, "3453", "Delay", EARLY),
        ("QB-BBB", None, "3453", "Delay", EARLY),
        (None, noon, "3453", "Delay", EARLY),
    ]
    return [(2**40 + index, *entry) for index, entry in enumerate(entries)]


def _requests() -> list[tuple]:
    invalid_dates = [
        None,
        "",
        "300224",
        "29022",
        "290224 ",
        "290224\n",
        "2024-02-29",
        "٢٩٠٢٢٤",
    ]
    pairs = [
        *[("QA-AAA", "290224"), ("QB-BBB", "270224")] * 3,
        *[(None, "290224")] * 4,
        *(
            ("QA-AAA", day)
            for day in [
                "270224",
                "280224",
                "010324",
                "020324",
                "100324",
                *invalid_dates,
            ]
        ),
        *(
            (aircraft, "290224")
            for aircraft in ["", "QB-BBB", "QB-BBB ", "qb-bbb", "QB–BBB", "ZZ-ZZZ"]
        ),
        ("QB-BBB", "010169"),
        ("QB-BBB", "311268"),
        ("QB-BBB", "280224"),
    ]
    return [
        (request_id, *pair, LATE if request_id % 2 else EARLY)
        for request_id, pair in enumerate(pairs)
    ]


def _archived_matrix() -> list[tuple]:
    rng = random.Random(7)
    valid_rows = []
    for _ in range(240):
        needs_maintenance = rng.random() < 0.3
        sensor_avg = rng.gauss(60 if needs_maintenance else 32, 5)
        fields = (
            f"{rng.uniform(0, 9):.1f}",
            rng.randint(0, 4),
            rng.randint(0, 80),
            f"{sensor_avg:.1f}",
        )
        valid_rows.append(
            (*map(str, fields), "Maintenance" if needs_maintenance else "NoMaintenance")
        )
    numeric_cases = [
        None,
        "",
        " 2 ",
        "\x0b2\x0c",
        "nan",
        "inf",
        "1e60",
        "1e-60",
        "2,5",
        "1f",
        "-3.75",
        "+.5",
        "3.",
        "1e2",
    ]
    integer_cases = [
        "2147483647",
        "2147483648",
        "-2147483648.9",
        "00000000000000000007",
        "-0.5",
    ]
    label_cases = [
        "",
        "maintenance",
        "Maintenance ",
        "Maintenance",
        "\uffee",
        "\U0001f600",
    ]
    rows = [
        *valid_rows,
        *valid_rows[:5],
        # Conflicting labels on identical features prevent linear separation, so the logistic fit has a finite optimum.
        *(
            (*row[:4], label)
            for row in valid_rows[5:11]
            for label in ("Maintenance", "NoMaintenance")
        ),
        *((text, "1", "1", text, "NoMaintenance") for text in numeric_cases),
        *(("1", text, "1", "30", "NoMaintenance") for text in numeric_cases),
        *(("1", "1", text, "30", None) for text in integer_cases),
        *(("1", "1", "1", "40.1", label) for label in label_cases),
        ("FH", "FC", "DM", "SensorAVG", "Label"),
    ]
    return [(index - 20, *row) for index, row in enumerate(rows)]


def _evaluation_pairs() -> list[tuple]:
    valid_pairs = (
        [(0.0, 0.0, 0.1)] * 29
        + [(0.0, 1.0, 0.75)] * 4
        + [(1.0, 1.0, 0.75)] * 9
        + [(1.0, 0.0, 0.0)] * 3
    )
    invalid_pairs = [
        (2.0, 1.0, 0.5),
        (None, 1.0, 0.5),
        (1.0, None, 1.0),
        (1.0, 1.0, math.nan),
        (0.0, 0.5, 1.5),
    ]
    runs = {
        1: valid_pairs + invalid_pairs,
        2: [(0.0, 0.0, 0.0), (0.0, 0.0, -0.0), (0.0, 0.0, None)],
        3: [(1.0, 0.0, 0.4), (0.0, 0.0, 0.4)],
        4: [(math.nan, 0.0, 0.2), (None, None, None)],
        5: [(1.0, 1.0, 0.9)],
    }
    return [(run_id, *pair) for run_id, pairs in runs.items() for pair in pairs]


def _tree_nodes() -> list[tuple]:
    def make_leaf(model_id, node_no, n_negative, n_positive):
        return (
            model_id,
            node_no,
            -1,
            -1,
            -1,
            0.0,
            float(n_positive > n_negative),
            [n_negative, n_positive],
        )

    # A mean of 40.1 is above this threshold as a double and below it as a 32-bit float.
    precision_sensitive_threshold = 40.099999
    return [
        make_leaf(3, 0, 3, 1),
        (7, 0, 1, 2, 3, 62.0, 0.0, [6, 4]),
        make_leaf(7, 1, 5, 1),
        make_leaf(7, 2, 1, 3),
        (2**33, 0, 9, 4, 3, precision_sensitive_threshold, 0.0, [70, 30]),
        (2**33, 9, 1, 2, 2, 66.5, 0.0, [62, 5]),
        make_leaf(2**33, 1, 61, 2),
        make_leaf(2**33, 2, 1, 3),
        (2**33, 4, 5, 6, 3, 61.0, 1.0, [8, 25]),
        make_leaf(2**33, 5, 4, 6),
        (2**33, 6, 7, 8, 0, 24.0, 1.0, [4, 19]),
        make_leaf(2**33, 7, 1, 18),
        make_leaf(2**33, 8, 3, 1),
    ]


TABLES = {
    "sensor_files": _sensor_files(),
    "sensor_readings": _sensor_readings(),
    "aircraft_utilization": _utilization(),
    "operation_interruptions": _interruptions(),
    "score_requests": _requests(),
    "archived_matrix": _archived_matrix(),
    "evaluation_pairs": _evaluation_pairs(),
    "tree_nodes": _tree_nodes(),
}
