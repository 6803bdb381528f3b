"""Check trained models for row counts, exact save/load round trips, and accuracy against a threshold baseline."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import desc

from tests.odd_fleet import TABLES, write_tables
from tests.support import (
    Stop,
    assert_rows_equal,
    fetch_sql_pandas,
    fetch_sql_rows,
    stop,
)
from wearwatch.domain import FEATURES, SEED
from wearwatch.errors import NoTrainingRowsError
from wearwatch.functions.labels import indexed_label
from wearwatch.jobs import full_run, training
from wearwatch.models import registry
from wearwatch.models.training import build_decision_tree, fit, predict
from wearwatch.operators import training_rows
from wearwatch.plans import archive, matrix_sql, scoring_sql
from wearwatch.plans import training as queries
from wearwatch.plans.archive_sql import USABLE_ROWS
from wearwatch.plans.folder import DataFolder
from wearwatch.sources.commits import CommitLog
from wearwatch.sources.matrix_csv import MatrixCsv, write_matrix_csv
from wearwatch.sources.outputs import resolve_current_folder, read_table
from wearwatch.sources.tables import (
    ARCHIVED_MATRIX,
    EVALUATION_PAIRS,
    REQUESTS,
    TREE_NODES,
)

PER_CLASS_METRICS = [
    (f"{kind}_{n}", f"{kind}ByLabel", n)
    for kind in ("recall", "precision")
    for n in (0, 1)
]


def best_threshold_accuracy(pdf: pd.DataFrame) -> float:
    """Return the best accuracy of the rule 'Maintenance if sensor_avg exceeds t' over all thresholds t."""
    sensor_avg = pdf.sensor_avg.to_numpy()
    y_true = (pdf.label == "Maintenance").to_numpy()
    return max(
        ((sensor_avg > threshold) == y_true).mean()
        for threshold in [-np.inf, *set(sensor_avg)]
    )


def assert_near_best(
    accuracy: float, pdf: pd.DataFrame, slack: float = 0.02, noise: float = 1.5
) -> None:
    assert accuracy >= best_threshold_accuracy(pdf) - slack - noise / len(pdf) ** 0.5


def read_report_text(spark, location: str) -> str:
    return "".join(
        path.read_text()
        for path in Path(resolve_current_folder(spark, location)).glob("*.txt")
    )


@pytest.fixture
def usable(data_dir) -> pd.DataFrame:
    return (
        fetch_sql_pandas(data_dir, USABLE_ROWS)
        .set_index("row_id")
        .astype(dict.fromkeys(FEATURES, float))
    )


def test_random_split_is_complete_uniform_and_independent_of_partitioning(
    spark, data_dir, usable
):
    split_df = archive.random_split(spark, data_dir)
    split_pdf = split_df.toPandas().set_index("row_id").sort_index()
    assert split_pdf.label.equals(usable.label.sort_index())
    half = len(split_pdf) // 2
    for group in (
        split_pdf,
        split_pdf.iloc[:half],
        split_pdf.iloc[half:],
        *(pdf for _, pdf in split_pdf.groupby("label")),
    ):
        assert (
            abs((group.part == "test").sum() - 0.3 * len(group))
            <= 2.5 * len(group) ** 0.5
        )
    repartitioned_df = training_rows.random_split(
        DataFolder(spark, data_dir).training_rows().repartition(5)
    )
    assert_rows_equal(repartitioned_df.select(*split_df.columns), split_df)


def test_csv_matrix_split_and_metrics_match_mllib(spark, odd_dir, out):
    df = DataFolder(spark, odd_dir).training_rows().drop("row_id")
    write_matrix_csv(df.sortWithinPartitions(desc("dm")), f"{out}/csv")
    (metrics,) = training.train_and_evaluate(
        spark, MatrixCsv(f"{out}/csv"), f"{out}/model", f"{out}/r"
    ).collect()

    train_df, test_df = df.randomSplit([0.7, 0.3], SEED)
    assert_rows_equal(
        training_rows.positional_split(df).where("part = 'test'").drop("part"), test_df
    )
    predictions_df = fit(build_decision_tree(), train_df).transform(
        test_df.select("*", indexed_label())
    )
    for name, metric, index in [("accuracy", "accuracy", 0), *PER_CLASS_METRICS]:
        evaluator = MulticlassClassificationEvaluator(
            labelCol="indexed_label", metricName=metric, metricLabel=index
        )
        assert metrics[name] == evaluator.evaluate(predictions_df)


def test_training_writes_report_quarantine_and_model_that_scores_unlabelled_rows(
    spark, data_dir, usable, out
):
    matrix_path = ARCHIVED_MATRIX.located_in(data_dir)
    (row,) = training.train_and_evaluate(
        spark, matrix_path, f"{out}/model", f"{out}/report"
    ).collect()
    assert (
        row.usable_rows
        == len(usable)
        == row.train_rows + row.tn + row.fp + row.fn + row.tp
    )
    assert read_table(spark, f"{out}/report/quarantine").count() == spark.read.parquet(
        matrix_path
    ).count() - len(usable)
    assert_near_best(row.accuracy, usable)
    assert f"accuracy: {row.accuracy}\n  recall of NoMaintenance: " in read_report_text(
        spark, f"{out}/report/text"
    )

    assert (
        sum(registry.load_tree(spark, f"{out}/model").routes[0].end.class_counts)
        == row.train_rows
    )
    test_df = training_rows.random_split(
        DataFolder(spark, data_dir).training_rows()
    ).where("part = 'test'")
    predictions_df = registry.load_model(spark, f"{out}/model").transform(
        test_df.select(*FEATURES)
    )
    expected = [("Maintenance", row.tp + row.fp), ("NoMaintenance", row.tn + row.fn)]
    assert_rows_equal(predictions_df.groupBy("predicted_label").count(), expected)


def test_single_class_training_returns_null_metrics_for_missing_class(spark, tmp_path):
    rows = [(n, "1", "1", "1", str(n), "NoMaintenance") for n in range(40)]
    (row,) = queries.train_and_evaluate_tree(
        spark, write_tables(tmp_path, archived_matrix=rows)
    ).collect()
    assert (row.accuracy, row.recall_0, row.recall_1, row.precision_1) == (
        1.0,
        1.0,
        None,
        None,
    )


def test_training_raises_without_usable_rows(spark, tmp_path):
    folder = write_tables(
        tmp_path, archived_matrix=[(1, "FH", "FC", "DM", "SensorAVG", "Label")]
    )
    with pytest.raises(NoTrainingRowsError):
        queries.train_and_evaluate_tree(spark, folder)


def test_published_node_counts_match_tree_traversal(spark, data_dir, usable):
    nodes = {
        node.node_no: node for node in queries.fit_tree_nodes(spark, data_dir).collect()
    }

    def count_correct_in_subtree(node_no: int, pdf: pd.DataFrame, depth: int) -> int:
        node = nodes.pop(node_no)
        positives = (pdf.label == "Maintenance").sum()
        assert (node.depth, node.node_rows, node.maintenance_rows) == (
            depth,
            len(pdf),
            positives,
        ) and depth <= 5
        assert node.prediction == (2 * positives > len(pdf))
        if node.left_child == -1:
            assert (node.right_child, node.feature_index, node.threshold) == (
                -1,
                -1,
                None,
            )
            return max(positives, len(pdf) - positives)
        left_mask = pdf[FEATURES[node.feature_index]] <= node.threshold
        children = [
            (node.left_child, pdf[left_mask]),
            (node.right_child, pdf[~left_mask]),
        ]
        return sum(
            count_correct_in_subtree(child, child_pdf, depth + 1)
            for child, child_pdf in children
        )

    assert_near_best(
        count_correct_in_subtree(0, usable, 0) / len(usable),
        usable,
        slack=0.01,
        noise=0.5,
    )
    assert not nodes


def test_reloaded_tree_probabilities_match_training_class_frequencies(
    spark, data_dir, usable
):
    pdf = queries.holdout_predictions(spark, data_dir).toPandas().set_index("row_id")
    assert (
        pdf.label.sort_index().equals(usable.label.sort_index())
        and pdf.same_after_reload.all()
    )
    assert ((pdf.probability > 0.5) == (pdf.predicted_label == "Maintenance")).all()
    positive_rates = (
        (pdf.label == "Maintenance")[pdf.part == "train"]
        .groupby(pdf.probability)
        .mean()
    )
    assert (
        np.allclose(positive_rates.index, positive_rates)
        and pdf.probability.nunique() == len(positive_rates) <= 32
    )
    test_pdf = pdf[pdf.part == "test"]
    assert_near_best(
        (test_pdf.label == test_pdf.predicted_label).mean(), usable.loc[test_pdf.index]
    )


def test_cross_validation_matches_separate_fits_and_saves_best_depth(
    spark, odd_dir, out
):
    trials = training.choose_depth(
        spark, ARCHIVED_MATRIX.located_in(odd_dir), out
    ).toPandas()
    usable = fetch_sql_pandas(odd_dir, USABLE_ROWS)
    for trial in trials.itertuples():
        fold = usable[usable.row_id % 3 == trial.fold]
        assert (trial.train_rows, trial.test_rows) == (
            len(usable) - len(fold),
            len(fold),
        )
        assert_near_best(trial.accuracy, fold)

    df = DataFolder(spark, odd_dir).training_rows()
    for trial in trials[trials.fold == 1].itertuples():
        model = fit(
            build_decision_tree(trial.max_depth), df.where("pmod(row_id, 3) <> 1")
        )
        assert (
            predict(model, df)
            .where("pmod(row_id, 3) = 1 AND predicted_label = label")
            .count()
            == trial.correct
        )

    best_depth = trials.groupby("max_depth").correct.sum().idxmax()
    assert (
        len(trials) == 9 and (trials.chosen == (trials.max_depth == best_depth)).all()
    )
    saved_tree = registry.load_tree(spark, out)
    assert saved_tree.depth <= best_depth and sum(
        saved_tree.routes[0].end.class_counts
    ) == len(usable)


def test_random_forest_is_accurate_and_calibrated(spark, data_dir, usable):
    pdf = queries.forest_challenger(spark, data_dir).toPandas().set_index("row_id")
    test_pdf = usable[usable.index % 10 >= 7]
    assert sorted(pdf.index) == sorted(test_pdf.index)
    assert ((pdf.probability > 0.5) == (pdf.predicted_label == "Maintenance")).all()
    assert_near_best(
        (pdf.label == pdf.predicted_label).mean(), test_pdf, slack=0.01, noise=1
    )
    assert (
        abs(pdf.probability.mean() - (pdf.label == "Maintenance").mean())
        <= 0.03 + 2 / len(pdf) ** 0.5
    )


def logistic_loss(pdf: pd.DataFrame, weights, features=FEATURES) -> float:
    logit = weights[0] + pdf[features].to_numpy(float) @ weights[1:]
    return np.logaddexp(0, np.where(pdf.label == "Maintenance", -logit, logit)).mean()


def min_logistic_loss(pdf: pd.DataFrame, features=FEATURES) -> float:
    """Return the minimum log loss found by Newton's method. Assumes the data has no extreme outliers."""
    design = np.column_stack([np.ones(len(pdf)), pdf[features]]).astype(float)
    y_true = (pdf.label == "Maintenance").to_numpy()
    weights = np.zeros(len(features) + 1)
    for _ in range(30):
        y_prob = 1 / (1 + np.exp(-design @ weights))
        weights += np.linalg.solve(
            design.T * (y_prob * (1 - y_prob)) @ design, design.T @ (y_true - y_prob)
        )
    return logistic_loss(pdf, weights, features)


def test_logistic_regression_loss_matches_newtons_method(spark, data_dir, usable):
    row_count, *weights, log_loss = queries.logistic_baseline(spark, data_dir).first()
    assert row_count == len(usable)
    assert log_loss == pytest.approx(logistic_loss(usable, weights), abs=1e-12)
    assert log_loss == pytest.approx(min_logistic_loss(usable), abs=1e-9)


@pytest.mark.parametrize(
    ("level", "label", "free"),
    [
        ("1e15", "Maintenance", FEATURES),
        ("1e30", "Maintenance", FEATURES),
        ("1e30", "NoMaintenance", FEATURES[:3]),
    ],
)
def test_logistic_regression_reaches_minimum_loss_with_outlier(
    spark, odd_dir, tmp_path, level, label, free
):
    """The outlier's loss can be driven to zero. If it contradicts the trend, it forces the sensor weight to zero."""
    inliers = fetch_sql_pandas(odd_dir, USABLE_ROWS)
    folder = write_tables(
        tmp_path,
        archived_matrix=[
            *TABLES["archived_matrix"],
            (9999, "1", "1", "1", level, label),
        ],
    )
    row_count, *weights, log_loss = queries.logistic_baseline(spark, folder).first()
    assert row_count == len(inliers) + 1
    assert log_loss == pytest.approx(
        logistic_loss(fetch_sql_pandas(folder, USABLE_ROWS), weights), abs=1e-12
    )
    assert log_loss == pytest.approx(
        min_logistic_loss(inliers, free) * len(inliers) / row_count, abs=1e-8
    )


def test_backtest_trains_only_on_mature_labels(spark, data_dir):
    matrix_pdf = fetch_sql_pandas(data_dir, matrix_sql.DISTINCT_MATRIX)
    result_df = queries.monthly_backtest(spark, data_dir)
    expected_sql = f"SELECT * FROM ({matrix_sql.DISTINCT_MATRIX}) WHERE day BETWEEN '2024-03-01' AND '2024-06-30'"
    assert_rows_equal(
        result_df.drop("train_rows", "predicted_label"),
        fetch_sql_rows(data_dir, expected_sql),
    )
    pdf = result_df.toPandas()
    for month, train_count in {
        (row.day.replace(day=1), row.train_rows) for row in pdf.itertuples()
    }:
        assert (
            train_count == (matrix_pdf.day.dt.date <= month - timedelta(days=7)).sum()
        )
    assert_near_best((pdf.label == pdf.predicted_label).mean(), pdf)


def test_backtest_skips_month_without_training_history(spark, odd_dir):
    assert queries.monthly_backtest(spark, odd_dir, [date(1969, 1, 1)]).isEmpty()


def test_retraining_evaluates_current_and_candidate_on_same_holdout(spark, data_dir):
    (row,) = queries.retrain_and_promote(spark, data_dir).collect()
    pdf = fetch_sql_pandas(
        data_dir, scoring_sql.tree_traversal_sql(matrix_sql.DISTINCT_MATRIX)
    )
    test_pdf = pdf[pdf.day >= "2024-05-01"]
    assert row[:3] == (
        (pdf.day < "2024-04-25").sum(),
        len(test_pdf),
        (test_pdf.label == test_pdf.predicted_label).sum(),
    )
    assert row.promoted == (row.candidate_correct > row.current_correct)
    if len(test_pdf):
        assert_near_best(row.candidate_correct / row.test_rows, test_pdf)


def test_promotes_only_better_tree_and_keeps_current_on_failed_commit(
    spark, sample_dir, odd_dir, out, monkeypatch
):
    always_negative_tree = registry.load_trees(spark, TREE_NODES.located_in(odd_dir))[
        -1
    ]
    registry.save_tree(spark, always_negative_tree, f"{out}/model")
    matrix_df = DataFolder(spark, sample_dir).distinct_matrix()

    def try_promote(test_from: date = date(2024, 5, 1)) -> bool:
        training.retrain_and_promote(
            matrix_df, test_from, f"{out}/model", f"{out}/report"
        )
        return read_table(spark, f"{out}/report").first().promoted

    assert not try_promote(date(2000, 1, 1))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(CommitLog, "commit", stop)
        try_promote()
    assert (
        registry.load_tree(spark, f"{out}/model").records()
        == always_negative_tree.records()
    )
    assert [try_promote(), try_promote()] == [True, False]
    assert (
        registry.load_tree(spark, f"{out}/model").model_id
        == always_negative_tree.model_id + 1
    )


def test_full_run_predictions_agree_with_matrix_labels(spark, sample_dir):
    result_df = queries.build_train_score(spark, sample_dir)
    expected_sql = (
        f"SELECT * EXCLUDE (predicted_label) FROM ({scoring_sql.REQUEST_ANSWERS})"
    )
    assert_rows_equal(
        result_df.drop("matrix_rows", "predicted_label"),
        fetch_sql_rows(sample_dir, expected_sql),
    )
    pdf = result_df.toPandas()
    matrix_pdf = fetch_sql_pandas(sample_dir, matrix_sql.LABELLED_MATRIX)
    assert (pdf.matrix_rows == len(matrix_pdf)).all() and (
        pdf.predicted_label.notna() == (pdf.status == "ok")
    ).all()
    labels_pdf = matrix_pdf.assign(day=matrix_pdf.day.dt.date)[
        ["aircraft", "day", "sensor_avg", "label"]
    ]
    joined_pdf = (
        pdf[["aircraft", "day", "predicted_label"]].merge(labels_pdf).drop_duplicates()
    )
    assert not joined_pdf.duplicated(["aircraft", "day"]).any()
    assert_near_best(
        (joined_pdf.label == joined_pdf.predicted_label).mean(), joined_pdf
    )


def test_full_run_resumes_from_failed_stage(
    spark, odd_dir, odd_sources, out, monkeypatch
):
    def run():
        return full_run.run_all(spark, odd_sources, REQUESTS.located_in(odd_dir), out)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(registry, "save_model", stop)
        run()
    monkeypatch.setattr(full_run, "build_matrix", stop)
    assert run().count() == DataFolder(spark, odd_dir).requests().count()
    # After a successful run, the next one starts over by rebuilding the matrix.
    with pytest.raises(Stop):
        run()


def test_report_lists_per_class_metrics_for_each_run(spark, odd_dir, out):
    training.report_runs(spark, EVALUATION_PAIRS.located_in(odd_dir), out)
    assert (
        "Run 3\n"
        "  accuracy: 0.5\n"
        "  recall of NoMaintenance: 1.0\n"
        "  recall of Maintenance: 0.0\n"
        "  precision of NoMaintenance: 0.5\n"
        "  precision of Maintenance: undefined\n"
    ) in read_report_text(spark, f"{out}/text")
