"""Tests for the command-line interface."""

import json

import pytest

from tests.support import assert_matches_sql, assert_rows_equal
from wearwatch import cli
from wearwatch.jobs.matrix import MATRIX
from wearwatch.plans import evaluation_sql, matrix_sql
from wearwatch.sources.matrix_csv import MatrixCsv
from wearwatch.sources.outputs import read_table
from wearwatch.sources.store import Store
from wearwatch.sources.tables import Database
from wearwatch.sources.walk import FileTree


@pytest.fixture
def inputs(spark, odd_sources) -> list[str]:
    return [
        f"--sensor-files={odd_sources.sensor_files}",
        f"--utilization={odd_sources.utilization}",
        f"--interruptions={odd_sources.interruptions}",
    ]


def test_resolves_source_type_from_prefix(tmp_path):
    options = {
        "url": "jdbc:postgresql://warehouse.example/fleet",
        "dbtable": "utilization",
    }
    (tmp_path / "options.json").write_text(json.dumps(options))
    assert cli.source(f"jdbc:{tmp_path}/options.json") == Database(options)
    assert cli.source("tree:hdfs:///flights") == FileTree("hdfs:///flights")
    assert cli.source("csv:matrix.csv") == MatrixCsv("matrix.csv")
    assert cli.source("hdfs:///table") == "hdfs:///table"


def test_build_train_and_score_end_to_end(inputs, out, capsys):
    score_args = ["score-one", "QC-CCC", "170224", *inputs[:2], f"--model={out}/model"]
    assert cli.main(score_args) == 1
    assert "no saved model" in capsys.readouterr().err

    assert cli.main(["build-matrix", *inputs, f"--output={out}/matrix"]) == 0
    assert (
        cli.main(
            [
                "train",
                f"--matrix=csv:{out}/matrix/csv",
                f"--model={out}/model",
                f"--report={out}/r",
            ]
        )
        == 0
    )
    assert cli.main(score_args) == 0
    stdout = " ".join(capsys.readouterr().out.split())
    assert (
        "accuracy |" in stdout
        and "status | ok" in stdout
        and "sensor_avg | 63.0" in stdout
    )


def test_creates_store_with_requested_period(spark, odd_dir, inputs, out):
    assert cli.main(["refresh-matrix", *inputs, f"--store={out}", "--period=day"]) == 0
    assert Store(spark, out).period == "day"
    assert (
        cli.main(["export", "matrix", f"--store={out}", f"--output={out}-export"]) == 0
    )
    for matrix_df in (
        Store(spark, out).read(MATRIX),
        read_table(spark, f"{out}-export"),
    ):
        assert_matches_sql(matrix_df, odd_dir, matrix_sql.DISTINCT_MATRIX)


def test_named_query_output_is_readable_by_external_tools(spark, odd_dir, out, capsys):
    assert (
        cli.main(["query", "confusion_matrix", f"--data={odd_dir}", f"--output={out}"])
        == 0
    )
    capsys.readouterr()
    assert cli.main(["current", out]) == 0
    for output_df in (
        read_table(spark, out),
        spark.read.parquet(capsys.readouterr().out.strip()),
    ):
        assert_matches_sql(output_df, odd_dir, evaluation_sql.CONFUSION_MATRIX)


def test_keep_tail_propagates_from_matrix_through_model_to_scoring(spark, inputs, out):
    assert (
        cli.main(
            ["build-matrix", *inputs, f"--output=plain:{out}/matrix", "--keep-tail"]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "train",
                f"--matrix=csv:{out}/matrix/csv",
                f"--model=plain:{out}/m",
                f"--report={out}/r",
            ]
        )
        == 0
    )
    assert (
        cli.main(
            ["score-rows", *inputs[:2], f"--model={out}/m", f"--output={out}/scores"]
        )
        == 0
    )
    scored_df, training_df = (
        spark.read.parquet(f"{out}/{name}") for name in ("scores", "matrix/table")
    )
    assert_rows_equal(
        scored_df.drop("probability", "predicted_label"),
        training_df.drop("label").distinct(),
    )
