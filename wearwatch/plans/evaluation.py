"""Queries that evaluate past training runs on their holdout rows."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.jobs.training import report_runs
from wearwatch.operators import metrics
from wearwatch.plans.folder import DataFolder
from wearwatch.sources.scratch import new_scratch_location
from wearwatch.sources.tables import EVALUATION_PAIRS


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actual versus predicted classes for each run."""
    return metrics.confusion_matrix(DataFolder(spark, data_dir).read(EVALUATION_PAIRS))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and per-class recall and precision for each run, and write a text report."""
    return report_runs(
        spark,
        EVALUATION_PAIRS.located_in(data_dir),
        new_scratch_location(spark, "metrics"),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the true and false positives at every possible alarm threshold."""
    return metrics.sweep_thresholds(DataFolder(spark, data_dir).read(EVALUATION_PAIRS))


def cheapest_alarm_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's minimum-cost threshold, where a false negative costs as much as five false positives."""
    return metrics.find_min_cost_thresholds(
        DataFolder(spark, data_dir).read(EVALUATION_PAIRS)
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted probabilities with the observed positive rate, in ten bins."""
    return metrics.calibration(DataFolder(spark, data_dir).read(EVALUATION_PAIRS))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's threshold-independent metrics: ROC AUC and Brier score."""
    return metrics.compute_roc_auc(DataFolder(spark, data_dir).read(EVALUATION_PAIRS))


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bootstrap confidence intervals for each run's metrics."""
    return metrics.compute_bootstrap_intervals(
        DataFolder(spark, data_dir).read(EVALUATION_PAIRS)
    )
