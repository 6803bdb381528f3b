"""Tests for the database, file tree and CSV readers, and the single-source extract jobs."""

import gc
import os
import weakref
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests import odd_fleet
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    settings,
    fetch_sql_rows,
)
from wearwatch.errors import MissingColumnsError, UsageError
from wearwatch.jobs import extract
from wearwatch.jobs.matrix import build_matrix
from wearwatch.operators import events, training_rows
from wearwatch.plans import matrix_sql, sensors_sql
from wearwatch.sources import tables
from wearwatch.sources.matrix_csv import MatrixCsv, read_matrix_csv
from wearwatch.sources.outputs import read_table
from wearwatch.sources.progress import arrived_before
from wearwatch.sources.tables import Database, FleetSources
from wearwatch.sources.walk import FileTree, PagedFileTree


@pytest.fixture(scope="module")
def file_tree(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("file tree")
    for path, content, _ in odd_fleet.TABLES["sensor_files"]:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content.encode())
    return str(root)


@pytest.fixture(scope="module")
def databases(spark, odd_dir, tmp_path_factory) -> tuple[Database, Database]:
    """Load utilization and interruptions, without IDs or arrival times, into Spark's bundled in-memory Derby."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "log")
    )
    url = "jdbc:derby:memory:fleet;create=true"
    utilization_df = tables.UTILIZATION.read(
        spark, tables.UTILIZATION.located_in(odd_dir)
    )
    interruptions_df = tables.INTERRUPTIONS.read(
        spark, tables.INTERRUPTIONS.located_in(odd_dir)
    )
    # Derby cannot store NaN, and Spark's JDBC writer cannot write a null to a Derby VARCHAR column.
    dfs_by_table = {
        "facts": utilization_df.where(
            "aircraftid IS NOT NULL AND coalesce(flighthours, 0) < double('inf')"
        ),
        "log": interruptions_df.dropna(
            subset=["aircraftregistration", "subsystem", "kind"]
        ),
    }
    for table_name, df in dfs_by_table.items():
        varchar_ddl = ", ".join(
            f"{column} VARCHAR(40)" for column, dtype in df.dtypes if dtype == "string"
        )
        df.write.option("createTableColumnTypes", varchar_ddl).jdbc(url, table_name)
    partition_options = {
        "partitionColumn": "timeid",
        "lowerBound": "2024-02-01",
        "upperBound": "2024-03-01",
    }
    return (
        Database(
            {"url": url, "dbtable": "facts", "numPartitions": "3", **partition_options}
        ),
        Database({"url": url, "dbtable": "log"}),
    )


@pytest.mark.parametrize("tree", [FileTree, PagedFileTree])
def test_matrix_from_jdbc_and_files_matches_matrix_from_tables(
    spark, odd_dir, file_tree, databases, out, tree
):
    matrix_df = build_matrix(spark, FleetSources(tree(file_tree), *databases), out)
    assert_matches_sql(matrix_df, odd_dir, matrix_sql.LABELLED_MATRIX)


def test_jdbc_read_is_partitioned_and_pushes_down_filters(spark, databases):
    utilization_db, interruptions_db = databases
    assert tables.UTILIZATION.read(spark, utilization_db).rdd.getNumPartitions() == 3
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            events.get_maintenance_events(
                tables.INTERRUPTIONS.read(spark, interruptions_db)
            )
        )
    assert (
        "*EqualTo(subsystem,3453)" in plan
        and "*In(kind, [AircraftOnGround,Delay,Safety])" in plan
    )


@pytest.mark.parametrize("column", ['"timeid"', '"flightcycles"'])
def test_jdbc_partition_bounds_are_inferred(spark, databases, column):
    jdbc_options = {key: databases[0].options[key] for key in ("url", "dbtable")}
    df = Database(
        {**jdbc_options, "partitionColumn": column, "numPartitions": "4"}
    ).read(spark)
    assert df.rdd.getNumPartitions() == 4
    assert_rows_equal(df, Database(jdbc_options).read(spark))


def test_repr_hides_database_options():
    # Dummy password, used only in this test.
    assert "hunter2" not in repr(
        FleetSources(utilization=Database({"password": "hunter2"}))
    )


def test_missing_column_error_includes_column_name(spark, odd_sources, out):
    spark.read.parquet(odd_sources.utilization).drop("flightcycles").write.parquet(
        f"{out}/input"
    )
    with pytest.raises(MissingColumnsError, match="aircraft_utilization.*flightcycles"):
        extract.extract_utilization(spark, f"{out}/input", out)


def test_missing_source_error_includes_source_name(spark, tmp_path, out):
    for source in (out, FileTree(out), str(tmp_path)):
        with pytest.raises(UsageError, match="there is no sensor_files at"):
            tables.SENSOR_FILES.read(spark, source)


def test_column_types_and_casing_are_normalized_to_declared_schema(spark, out):
    select_list = "'QA-AAA' AIRCRAFTID, '2024-01-05' TimeId, 1.5 flighthours, 2L flightcycles, 3.999D delayedminutes"
    spark.sql(f"SELECT {select_list}").write.parquet(f"{out}/input")
    assert_rows_equal(
        extract.extract_utilization(spark, f"{out}/input", out),
        [("QA-AAA", date(2024, 1, 5), 1.5, 2, 3)],
    )


def test_valid_and_quarantined_utilization_counts_sum_to_input_count(
    spark, odd_sources, out
):
    valid_df = extract.extract_utilization(spark, odd_sources.utilization, out)
    reasons = [row.reason for row in read_table(spark, f"{out}/quarantine").collect()]
    assert valid_df.count() + len(reasons) == len(
        odd_fleet.TABLES["aircraft_utilization"]
    )
    assert set(reasons) == {
        "flighthours_not_finite",
        *(f"missing_{column}" for column in tables.UTILIZATION.columns),
    }


def test_only_incomplete_events_are_quarantined(spark, odd_sources, out):
    extract.extract_events(spark, odd_sources.interruptions, out)
    reasons_df = read_table(spark, f"{out}/quarantine").select("reason")
    assert_rows_equal(reasons_df, [("missing_registration",), ("missing_starttime",)])


def test_audit_lists_files_with_non_ok_status(spark, odd_sources, out):
    audit_df = extract.audit_sensor_files(spark, odd_sources.sensor_files, out)
    assert_rows_equal(
        read_table(spark, f"{out}/not_ok"),
        [row for row in audit_df.collect() if row.status != "ok"],
    )


def test_sensor_folder_ingestion_is_idempotent(spark, odd_dir, file_tree, out):
    extract.ingest_sensor_folder(spark, file_tree, out)
    extract.ingest_sensor_folder(spark, f"{file_tree}/", out)
    readings_df = read_table(spark, f"{out}/readings")
    columns = "path, line_no, aircraft, day, value, kept"
    expected_sql = f"SELECT {columns} FROM ({sensors_sql.FILE_LINES}) WHERE day IS NOT NULL AND value IS NOT NULL"
    assert_rows_equal(
        readings_df.select(*columns.split(", ")), fetch_sql_rows(odd_dir, expected_sql)
    )
    assert len(readings_df.inputFiles()) == 1

    is_malformed_file = col("path") == "a/280224-AMS-OSL-0001-QB-BBB.csv"
    assert_rows_equal(
        readings_df.where(is_malformed_file & col("line_no").between(5, 7)).select(
            "ts", "series"
        ),
        [(None, "eventData"), (datetime(2024, 3, 10, 2, 30), "selfTest"), (None, "")],
    )
    quarantine_df = read_table(spark, f"{out}/quarantine")
    invalid_lines = [(2, "repeated_header"), (3, "blank_line"), (4, "too_few_fields")]
    assert_rows_equal(
        quarantine_df.where(is_malformed_file).select("line_no", "reason"),
        invalid_lines,
    )
    assert_rows_equal(
        quarantine_df.where("path = 'notes.txt'").select("line_no", "reason"),
        [(None, "bad_name")],
    )
    is_empty_file = col("path") == "a/290224-AMS-OSL-0003-QB-BBB.csv"
    assert_rows_equal(
        quarantine_df.where(is_empty_file).select("reason"), [("too_short",)]
    )


def test_paged_tree_reads_hidden_files_and_special_character_paths(spark, tmp_path):
    file_contents = {
        "empty": "",
        "_late/.hidden": "é",
        "k=v/10:30 [1]*/a+b%20.gz": "plain\r\n",
        "a/b/c/d.csv": "deep",
    }
    file_contents |= {
        "_late/shown.csv": "in a hidden folder",
        "10:30.csv": "colon",
        "x._COPYING_": "half",
        ".x.crc": "sum",
    }
    (tmp_path / "nothing here").mkdir()
    for path, content in file_contents.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content.encode())
        os.utime(tmp_path / path, (0, 86_400))
    # Midnight UTC is 19:00 in the session time zone.
    expected = [
        (path, content, datetime(1970, 1, 1, 19))
        for path, content in file_contents.items()
    ]
    assert_rows_equal(
        tables.SENSOR_FILES.read(spark, PagedFileTree(str(tmp_path))), expected
    )


def test_paged_tree_reads_hadoop_only_filesystem(spark, tmp_path):
    file_contents = {"empty": "", "_late/.hidden": "é", "a/b/c.csv": "deep"}
    for path, content in file_contents.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content.encode())
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.walked.link./tree", tmp_path.as_uri()
    )
    assert_rows_equal(
        PagedFileTree("viewfs://walked/tree", page_size=2)
        .read(spark)
        .select("path", "content"),
        file_contents.items(),
    )


def test_flat_folder_is_paginated_and_read_in_jvm(spark, tmp_path):
    file_contents = {f"{i}.csv": "x" * (i % 10) for i in range(45)}
    for name, content in file_contents.items():
        (tmp_path / name).write_text(content)
    tree = PagedFileTree(str(tmp_path), page_size=20)
    pages = list(tree.pages(spark))
    assert [page_df.count() for page_df in pages] == [20, 20, 5]
    assert sum(
        len(page_df.inputFiles()) for page_df in pages
    ) == 40 and "Python" not in get_executed_plan(pages[0])
    assert_rows_equal(tree.read(spark).select("path", "content"), file_contents.items())


def test_paged_tree_releases_processed_pages(spark, tmp_path):
    for i in range(5):
        (tmp_path / f"{i}.csv").write_text("x")
    page_refs = []
    # Automatic garbage collection runs too rarely to rely on and must not affect the result.
    gc.disable()
    try:
        for page_df in PagedFileTree(str(tmp_path), page_size=1).pages(spark):
            assert page_df.count() == 1
            page_refs.append(weakref.ref(page_df._jdf))
        assert [ref() is None for ref in page_refs[:-2]] == [True] * 3
    finally:
        gc.enable()


def test_page_of_small_files_is_compacted_into_one_file_with_few_tasks(
    spark, tmp_path, out
):
    file_contents = {f"{i}.csv": str(i) for i in range(600)}
    (tmp_path / "tree").mkdir()
    for name, content in file_contents.items():
        (tmp_path / "tree" / name).write_text(content)
    untuned_conf = {
        "spark.sql.files.openCostInBytes": "4m",
        "spark.sql.files.maxPartitionBytes": "4m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "packing")
    try:
        with settings(spark, untuned_conf):
            PagedFileTree(f"{tmp_path}/tree").pack(spark, out)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("packing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    task_counts = [
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    ]
    assert max(task_counts) <= 2 * sc.defaultParallelism
    compacted_df = spark.read.parquet(out)
    assert len(compacted_df.inputFiles()) == 1
    assert_rows_equal(compacted_df.select("path", "content"), file_contents.items())


@pytest.mark.parametrize("tree", [FileTree, PagedFileTree])
def test_path_and_modification_time_filters_prune_files(spark, tmp_path, tree):
    for name in ("old.csv", "other.txt", "wanted.csv"):
        (tmp_path / name).write_text(name)
    os.utime(tmp_path / "old.csv", (1e9, 1e9))
    files_df = tables.SENSOR_FILES.read(spark, tree(str(tmp_path)))
    # Delete these files after listing, so the read fails if it tries to open either one.
    for name in ("old.csv", "other.txt"):
        (tmp_path / name).unlink()
    is_recent_csv = col("path").endswith(".csv") & ~arrived_before(
        "modified_at", datetime(2020, 1, 1)
    )
    assert_rows_equal(
        files_df.where(is_recent_csv).select("content"), [("wanted.csv",)]
    )


def write_matrix_csv(folder: Path, *lines: str) -> str:
    (folder / "matrix.csv").write_text("\n".join(lines))
    return str(folder / "matrix.csv")


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    csv_path = write_matrix_csv(
        tmp_path, "FH,DM,FC,SensorAVG,Label", "1.5,30,2,40.5,Maintenance"
    )
    for df in (read_matrix_csv(spark, csv_path), MatrixCsv(csv_path).read(spark)):
        with pytest.raises(
            Exception, match="CSV header does not conform|FAILED_READ_FILE"
        ):
            df.collect()


def test_malformed_csv_lines_are_rejected_or_fail_strict_read(spark, tmp_path):
    lines = [
        "1.0E-5,2,30,40.5,Maintenance",
        "1,2,3,4,Maintenance,extra",
        "1,2,3",
        "1,two,3,4,Maintenance",
    ]
    csv_path = write_matrix_csv(tmp_path, "FH,FC,DM,SensorAVG,Label", *lines)
    validated_df = training_rows.validate_rows(
        tables.ARCHIVED_MATRIX.read(spark, MatrixCsv(csv_path))
    )
    assert_rows_equal(
        training_rows.filter_usable_rows(validated_df).drop("row_id"),
        [(1e-5, 2, 30, 40.5, "Maintenance")],
    )
    assert_rows_equal(
        training_rows.get_rejected_rows(validated_df).select("reason"),
        [("bad_label",), ("bad_sensor_avg",), ("bad_fc",)],
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_matrix_csv(spark, csv_path).collect()
