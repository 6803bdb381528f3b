"""Model training queries."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wearwatch.domain import CLASSES, FEATURES
from wearwatch.jobs import training
from wearwatch.jobs.full_run import run_all
from wearwatch.jobs.matrix import MatrixOptions
from wearwatch.jobs.scoring import score_feature_rows
from wearwatch.models.registry import save_tree
from wearwatch.models.training import Layout, build_decision_tree, build_random_forest
from wearwatch.models.validation import backtest
from wearwatch.plans.folder import DataFolder
from wearwatch.session import in_parallel
from wearwatch.sources.outputs import read_table
from wearwatch.sources.scratch import new_scratch_location
from wearwatch.sources.tables import ARCHIVED_MATRIX, REQUESTS, FleetSources

PROMOTION_TEST_FROM = date(2024, 5, 1)
BACKTEST_MONTHS = tuple(date(2024, month, 1) for month in range(3, 7))


def train_and_evaluate_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree on the archived matrix, save it, and evaluate it on the holdout set."""
    output = new_scratch_location(spark, "training")
    matrix_source = ARCHIVED_MATRIX.located_in(data_dir)
    return training.train_and_evaluate(
        spark, matrix_source, f"{output}/model", f"{output}/report"
    )


def build_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix, train a model and score all requests, adding the matrix row count to each result."""
    output = new_scratch_location(spark, "run")
    scored_df = run_all(
        spark, FleetSources.in_folder(data_dir), REQUESTS.located_in(data_dir), output
    )
    row_count = (
        lit(read_table(spark, f"{output}/matrix/table").count())
        .cast("bigint")
        .alias("matrix_rows")
    )
    return scored_df.select(
        "request_id", "aircraft", "day", "status", row_count, "predicted_label"
    )


def fit_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on the full archived matrix and return its nodes with their row counts."""
    output = new_scratch_location(spark, "tree")
    matrix_source = ARCHIVED_MATRIX.located_in(data_dir)
    class_counts = col("class_counts")
    return training.publish_final_tree(
        spark, matrix_source, f"{output}/model", f"{output}/nodes"
    ).select(
        "node_no",
        "depth",
        "left_child",
        "right_child",
        "feature_index",
        "threshold",
        (class_counts[0] + class_counts[1]).alias("node_rows"),
        class_counts[1].alias("maintenance_rows"),
        "prediction",
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived row with its prediction from the saved and reloaded tree, for error analysis."""
    matrix_source = ARCHIVED_MATRIX.located_in(data_dir)
    return training.predict_after_reload(
        spark, matrix_source, new_scratch_location(spark, "model")
    )


def cross_validate_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three-fold cross-validation over depths 2, 5 and 8, then refit and save the best model."""
    return training.choose_depth(
        spark,
        ARCHIVED_MATRIX.located_in(data_dir),
        new_scratch_location(spark, "model"),
    )


def forest_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random forest's holdout predictions, for comparison with the single decision tree."""
    output = new_scratch_location(spark, "forest")
    matrix_source = ARCHIVED_MATRIX.located_in(data_dir)
    return training.train_challenger(
        spark, matrix_source, f"{output}/model", f"{output}/report"
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression baseline with interpretable coefficients."""
    return training.fit_baseline(
        spark,
        ARCHIVED_MATRIX.located_in(data_dir),
        new_scratch_location(spark, "baseline"),
    )


def monthly_backtest(
    spark: SparkSession, data_dir: str, months: Sequence[date] = BACKTEST_MONTHS
) -> DataFrame:
    """Backtest monthly retraining by scoring each month with a tree trained only on earlier data."""
    return backtest(DataFolder(spark, data_dir).distinct_matrix(), months)


def retrain_and_promote(
    spark: SparkSession, data_dir: str, test_from: date = PROMOTION_TEST_FROM
) -> DataFrame:
    """Evaluate a retrained tree against a copy of the current model on recent data and keep the better one."""
    data_folder = DataFolder(spark, data_dir)
    output = new_scratch_location(spark, "promotion")
    save_tree(spark, data_folder.tree(), f"{output}/model")
    return training.retrain_and_promote(
        data_folder.distinct_matrix(), test_from, f"{output}/model", f"{output}/report"
    )


def serve_saved_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save three model variants, then score the fleet with each using only its saved path.

    Each variant has a directory under ``output`` containing its ``matrix``, ``model`` and ``scores``.
    """
    sources, output = FleetSources.in_folder(data_dir), output or new_scratch_location(
        spark, "serving"
    )
    configs = {
        "reordered": {
            "classifier": build_decision_tree(),
            "layout": Layout(FEATURES[::-1], CLASSES[::-1]),
        },
        "with_tail": {
            "classifier": build_decision_tree(),
            "options": MatrixOptions(drop_tail=False, distinct=True),
        },
        "forest": {"classifier": build_random_forest()},
    }

    def train_and_score(name: str) -> DataFrame:
        matrix_path, model_path, scores_path = (
            f"{output}/{name}/{subdir}" for subdir in ("matrix", "model", "scores")
        )
        training.train_on_fleet(
            spark, sources, matrix_path, model_path, **configs[name]
        )
        return score_feature_rows(spark, sources, model_path, scores_path).select(
            lit(name).alias("model"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        in_parallel(spark, *(partial(train_and_score, name) for name in configs)),
    )
