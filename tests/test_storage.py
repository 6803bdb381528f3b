"""Tests that outputs and stores are updated atomically and never delete existing files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import Stop, assert_rows_equal, get_executed_plan, settings
from wearwatch.errors import UsageError
from wearwatch.sources import scratch
from wearwatch.sources.commits import CommitLog
from wearwatch.sources.outputs import (
    resolve_current_folder,
    mark_unversioned,
    read_table,
    replacing,
    write_table,
)
from wearwatch.sources.store import Lookup, Store, StoredTable

COUNTS_TABLE = StoredTable("counts", "day date, n int")
BY_DAY_TABLE = StoredTable("by_day", COUNTS_TABLE.schema, keys=["day"])
JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)


def make_counts_df(spark, *rows):
    return scratch.create_small_dataframe(
        spark, [{"day": day, "n": n} for day, n in rows], COUNTS_TABLE.schema
    )


def test_rerun_replaces_output_and_preserves_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "keep.txt"
    unrelated_file.write_text("not ours")
    write_table(spark.range(3), str(tmp_path))
    first_version_dir = resolve_current_folder(spark, str(tmp_path))
    write_table(spark.range(5, 7), str(tmp_path))
    assert_rows_equal(read_table(spark, str(tmp_path)), [(5,), (6,)])
    assert unrelated_file.read_text() == "not ours"
    assert CommitLog(spark, str(tmp_path)).superseded_folders() == [first_version_dir]


def test_interrupted_write_is_not_visible_to_readers(spark, out):
    write_table(spark.range(1), out)
    with pytest.raises(Stop), replacing(spark, out) as folder:
        spark.range(9).write.parquet(folder)
        raise Stop
    assert_rows_equal(read_table(spark, out), [(0,)])
    assert CommitLog(spark, out).superseded_folders() == []


def test_latest_commit_is_found_at_every_log_length(spark, out):
    for version in range(10):
        log = CommitLog(spark, out)
        assert (log.version, log.entry.get("number", 0)) == (version, version)
        log.commit([], number=version + 1)


def test_second_concurrent_writer_fails_to_commit(spark, out):
    first_writer = Store(spark, out)
    second_writer = Store(spark, out)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_changes_are_isolated_until_committed(spark, out):
    store = Store(spark, out)
    store.append(COUNTS_TABLE, make_counts_df(spark, (JANUARY, 1)))
    store.notes["mark"] = "x"
    assert store.read(COUNTS_TABLE).count() == 1
    assert store.latest().read(COUNTS_TABLE).count() == 0
    store.commit()
    assert store.latest().read(COUNTS_TABLE).count() == 1
    assert store.latest().notes == {"mark": "x"}


@pytest.mark.parametrize("period", ["day", "month"])
def test_upsert_updates_and_deletes_keys_without_rewriting_files(spark, out, period):
    store = Store(spark, out, period)
    store.upsert(
        BY_DAY_TABLE,
        make_counts_df(spark, (JANUARY, 1), (FEBRUARY, 2), (FEBRUARY, 2), (None, 7)),
    )
    store.commit()
    store = Store(spark, out)
    assert store.period == period
    original_files = set(store.read(BY_DAY_TABLE).inputFiles())

    updates_df = make_counts_df(spark, (FEBRUARY, 3), (None, 8))
    store.upsert(BY_DAY_TABLE, updates_df)
    assert_rows_equal(
        store.read(BY_DAY_TABLE), [(JANUARY, 1), (FEBRUARY, 3), (None, 8)]
    )
    store.upsert(BY_DAY_TABLE, make_counts_df(spark), cancel=updates_df)
    assert_rows_equal(store.read(BY_DAY_TABLE), [(JANUARY, 1)])
    assert original_files < set(store.read(BY_DAY_TABLE).inputFiles())


def test_compaction_drops_superseded_rows_without_restoring_deleted_rows(
    spark, out, monkeypatch
):
    monkeypatch.setattr("wearwatch.sources.store._PACK_SIZE", 2)
    store = Store(spark, out)
    other_day = date(2024, 1, 1)
    store.upsert(BY_DAY_TABLE, make_counts_df(spark, (JANUARY, 1), (other_day, 1)))
    store.upsert(BY_DAY_TABLE, make_counts_df(spark, (other_day, 2)))
    assert spark.read.parquet(*store.read(BY_DAY_TABLE).inputFiles()).count() == 2
    for n in range(3, 7):
        store.upsert(
            BY_DAY_TABLE,
            make_counts_df(spark, (other_day, n)),
            cancel=make_counts_df(spark, (JANUARY, 0)) if n == 5 else None,
        )
    assert_rows_equal(store.read(BY_DAY_TABLE), [(other_day, 6)])


def test_unversioned_output_is_written_atomically_to_target_path_without_overwriting(
    spark, out
):
    with pytest.raises(Stop), replacing(spark, mark_unversioned(out)) as folder:
        spark.range(9).write.parquet(folder)
        raise Stop
    assert not Path(out).exists()
    assert_rows_equal(
        write_table(spark.range(1), mark_unversioned(out), note="kept beside the data"),
        [(0,)],
    )
    with pytest.raises(UsageError, match="exists already"):
        write_table(spark.range(5), mark_unversioned(out))
    assert_rows_equal(spark.read.parquet(out), [(0,)])


def test_staging_writes_few_files_and_cleans_up_on_exit(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1"}), scratch.staging(
        spark, "test"
    ) as stage:
        staged_df = stage(spark.range(100, numPartitions=20))
        (file_uri,) = staged_df.inputFiles()
        assert sorted(
            pq.read_table(file_uri.removeprefix("file://"))["id"].to_pylist()
        ) == list(range(100))
    assert not Path(file_uri.removeprefix("file:")).parents[1].exists()


def test_replace_rejects_rows_outside_target_periods(spark, out):
    with pytest.raises(ValueError, match="outside the replaced periods"):
        Store(spark, out).replace(
            COUNTS_TABLE, make_counts_df(spark, (JANUARY, 1)), ["2024-02-01"]
        )


def test_add_distinct_deduplicates_rows_with_nulls(spark, out):
    store = Store(spark, out)
    store.add_distinct(
        COUNTS_TABLE, make_counts_df(spark, (JANUARY, None), (JANUARY, None), (None, 1))
    )
    store.add_distinct(COUNTS_TABLE, make_counts_df(spark, (None, 1)))
    store.add_distinct(
        COUNTS_TABLE, make_counts_df(spark, (JANUARY, None), (FEBRUARY, 1))
    )
    assert_rows_equal(
        store.read(COUNTS_TABLE), [(JANUARY, None), (None, 1), (FEBRUARY, 1)]
    )


def test_appends_are_compacted_without_rewriting_larger_folders(
    spark, out, monkeypatch
):
    monkeypatch.setattr("wearwatch.sources.store._PACK_SIZE", 3)
    store, folders_per_commit = Store(spark, out), []
    for n in range(10):
        store.append(COUNTS_TABLE, make_counts_df(spark, (JANUARY, n)))
        store.commit()
        store = store.latest()
        folders_per_commit.append(
            {Path(path).parent for path in store.read(COUNTS_TABLE).inputFiles()}
        )
    assert_rows_equal(store.read(COUNTS_TABLE), [(JANUARY, n) for n in range(10)])
    assert [len(folders) for folders in folders_per_commit] == [
        1,
        2,
        1,
        2,
        3,
        2,
        3,
        4,
        1,
        2,
    ] and folders_per_commit[2] < folders_per_commit[7]


def test_add_distinct_deduplicates_min_and_max_dates(spark, out):
    store = Store(spark, out)
    rows = [(date.min, 1), (date.max, 2)]
    for _ in range(2):
        store.add_distinct(COUNTS_TABLE, make_counts_df(spark, *rows))
    assert_rows_equal(store.read(COUNTS_TABLE), rows)


def test_scratch_locations_use_session_checkpoint_dir(spark, out):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": out}):
            assert scratch.new_scratch_location(spark, "test").startswith(f"{out}/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=stub_context, conf={}))


@pytest.mark.parametrize("size, broadcast", [(100, True), (60_000, False)])
def test_lookup_uses_broadcast_join_only_for_small_batches(spark, out, size, broadcast):
    def make_range_df(start: int, end: int):
        return spark.range(start, end).selectExpr(
            f"date'{JANUARY}' AS day", "int(id) AS n"
        )

    store = Store(spark, out)
    keyed_table = StoredTable("keyed", COUNTS_TABLE.schema, keys=COUNTS_TABLE.columns)
    store.append(COUNTS_TABLE, make_range_df(0, size))
    store.upsert(keyed_table, make_range_df(0, size))
    store.upsert(keyed_table, make_range_df(size // 2, size))
    batch_df = make_range_df(10, size + 10)
    matched_df = Lookup(store, batch_df, keyed_table.keys).read(keyed_table)
    unmatched_df = store.unseen(COUNTS_TABLE, batch_df, COUNTS_TABLE.columns)
    assert [
        "Broadcast" in get_executed_plan(df) for df in (matched_df, unmatched_df)
    ] == [broadcast, broadcast]
    assert_rows_equal(matched_df, make_range_df(10, size))
    assert_rows_equal(unmatched_df, make_range_df(size, size + 10))
