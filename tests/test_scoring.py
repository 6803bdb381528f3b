"""Tests for saved decision trees and the scoring jobs that use them."""

import pytest
from pyspark.sql.functions import bool_and, col, expr

from tests.odd_fleet import write_table
from tests.support import Stop, assert_rows_equal
from wearwatch.errors import ModelNotFoundError
from wearwatch.jobs.scoring import answer_requests, score_fleet, score_one
from wearwatch.models import registry
from wearwatch.models.training import build_decision_tree, fit, predict
from wearwatch.models.tree import Node, Tree, with_leaves
from wearwatch.plans.folder import DataFolder
from wearwatch.sources.outputs import read_table, replacing
from wearwatch.sources.tables import REQUESTS, TREE_NODES


def leaf(node_no: int) -> Node:
    return Node(node_no, -1, -1, -1, None, 0.0, [1, 0])


@pytest.mark.parametrize(
    "answer",
    [
        ("QA-AAA", "270224", "ok", 3, 4.0, "Maintenance"),
        ("QA-AAA", "010324", "ok", 1, 40.1, "NoMaintenance"),
        ("QA-AAA", "020324", "no_sensor", None, None, None),
        ("QA-AAA", "100324", "no_utilization", None, None, None),
        ("ZZ-ZZZ", "100324", "no_utilization", None, None, None),
        ("QA-AAA", "300224", "bad_day", None, None, None),
    ],
    ids=[
        "disagreeing-rows",
        "float-precision",
        "no-sensor",
        "no-utilization",
        "neither",
        "bad-day",
    ],
)
def test_score_one_returns_expected_response(spark, odd_dir, odd_sources, answer):
    assert_rows_equal(
        score_one(spark, *answer[:2], odd_sources, TREE_NODES.located_in(odd_dir)),
        [answer],
    )


def test_rerun_overwrites_scores_and_records_model_id(spark, odd_dir, odd_sources, out):
    for tree in registry.load_trees(spark, TREE_NODES.located_in(odd_dir), newest=2):
        registry.save_tree(spark, tree, f"{out}/model")
        score_fleet(spark, odd_sources, f"{out}/model", f"{out}/scores")
        assert_rows_equal(
            read_table(spark, f"{out}/scores").select("model_id").distinct(),
            [(tree.model_id,)],
        )


def test_missing_empty_or_partially_written_model_raises_not_found(
    spark, odd_dir, odd_sources, tmp_path, out
):
    with pytest.raises(Stop), replacing(spark, f"{tmp_path}/half") as staging_dir:
        spark.range(1).write.parquet(staging_dir)
        raise Stop
    for model_location in (
        f"{tmp_path}/none",
        f"{tmp_path}/half",
        write_table(tmp_path / "empty", "tree_nodes", []),
    ):
        with pytest.raises(ModelNotFoundError, match="no saved model"):
            answer_requests(
                spark, REQUESTS.located_in(odd_dir), odd_sources, model_location, out
            )


def test_tree_expression_matches_saved_mllib_pipeline(spark, sample_dir, out):
    training_df = DataFolder(spark, sample_dir).training_rows()
    model = fit(build_decision_tree(max_depth=8), training_df)
    model.save(out)
    tree = registry.load_tree(spark, out)
    is_match = (tree.probability() == col("probability")) & (
        tree.alarm() == expr("predicted_label = 'Maintenance'")
    )
    assert predict(model, training_df).agg(bool_and(is_match)).first()[0]


def test_traverses_max_depth_tree(spark):
    split_nodes = [
        Node(depth, 100 + depth, depth + 1, 1, float(depth), 0.0, [1, 0])
        for depth in range(30)
    ]
    tree = Tree(
        1, [*split_nodes, *(leaf(100 + depth) for depth in range(30)), leaf(30)]
    )
    features_df = spark.range(31).selectExpr(
        "0 AS fh", "id AS fc", "0 AS dm", "0 AS sensor_avg"
    )
    expected = [*((depth, 100 + depth) for depth in range(30)), (30, 30)]
    assert_rows_equal(features_df.select("fc", tree.leaf()), expected)
    assert_rows_equal(
        with_leaves(features_df, [tree]).select("fc", "node_no"), expected
    )


@pytest.mark.parametrize("right_child", [0, 2], ids=["cycle", "missing-child"])
def test_rejects_malformed_tree(right_child):
    with pytest.raises(ValueError, match="not a whole binary tree"):
        Tree(1, [Node(0, 1, right_child, 0, 1.0, 0.0, [1, 0]), leaf(1)])


def test_node_limit_applies_to_requested_trees(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(registry, "MAX_NODES", 10)
    assert len(registry.load_tree(spark, TREE_NODES.located_in(odd_dir)).routes) == 9
    with pytest.raises(ValueError, match="more than 10 nodes"):
        registry.load_trees(spark, TREE_NODES.located_in(odd_dir))
