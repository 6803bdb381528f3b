"""Queries that evaluate saved decision trees against labelled data and actual maintenance events."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.models import inspection
from wearwatch.models.registry import load_trees
from wearwatch.operators import monitoring
from wearwatch.plans.folder import DataFolder


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and rank all saved models on the archived training matrix."""
    data = DataFolder(spark, data_dir)
    return inspection.compare_trees(
        data.training_rows(), load_trees(spark, data.models)
    )


def tree_leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the leaf rules of every saved tree and count the archived rows each rule covers."""
    data = DataFolder(spark, data_dir)
    return inspection.extract_leaf_rules(
        data.training_rows(), load_trees(spark, data.models)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's importance from the current model's accuracy when that feature is permuted."""
    data = DataFolder(spark, data_dir)
    return inspection.compute_permutation_importance(data.training_rows(), data.tree())


def leaf_outcome_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each leaf's maintenance rate in training with the rate observed in the fleet."""
    data = DataFolder(spark, data_dir)
    return inspection.compare_leaf_outcomes(data.distinct_matrix(), data.tree())


def monitor_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate predictions against actual labels per aircraft, per month and fleet-wide."""
    data = DataFolder(spark, data_dir)
    return monitoring.compute_accuracy_by_scope(data.scores(), data.label_window())


def event_warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the model warned of each maintenance event, with the lead time in days."""
    data = DataFolder(spark, data_dir)
    return monitoring.compute_warning_lead_times(
        data.events("interruption_id"), data.scores()
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize daily alerts into episodes and count the events in each episode's warning window."""
    data = DataFolder(spark, data_dir)
    return monitoring.sessionize_alerts(data.scores(), data.events())


def model_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft-days where the previous and current models disagree, and report which was correct."""
    data = DataFolder(spark, data_dir)
    trees = load_trees(spark, data.models, newest=2)
    return monitoring.compute_change_impact(
        data.features(), data.label_window(), old=trees[-1], new=trees[0]
    )
