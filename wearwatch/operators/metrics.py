"""Classification metrics. Maintenance is the positive class, and an undefined ratio is null."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from wearwatch.domain import CLASSES
from wearwatch.functions.labels import is_maintenance
from wearwatch.operators.skew import with_running_totals

# Confusion matrix cells, as (actual class, predicted class).
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

# Each metric maps to its (correct, incorrect) outcomes and equals correct / (correct + incorrect).
METRICS = {
    "accuracy": (["tn", "tp"], ["fp", "fn"]),
    "recall_0": (["tn"], ["fp"]),
    "recall_1": (["tp"], ["fn"]),
    "precision_0": (["tn"], ["fn"]),
    "precision_1": (["tp"], ["fp"]),
}
ALARM_METRICS = ("accuracy", "recall_1", "precision_1")


def outcome_counts(actual: Column, predicted: Column) -> list[Column]:
    """Return tn, fp, fn and tp aggregates for two class index columns. Values other than 0 and 1 are ignored."""
    return [
        count_if((actual == a) & (predicted == p)).alias(name)
        for name, (a, p) in OUTCOMES.items()
    ]


def label_outcome_counts() -> list[Column]:
    """Return `outcome_counts` for the string columns ``label`` and ``predicted_label``."""
    return outcome_counts(
        is_maintenance().cast("int"), is_maintenance("predicted_label").cast("int")
    )


def with_metrics(
    counts: DataFrame, names: tuple[str, ...] = tuple(METRICS)
) -> DataFrame:
    """Add the named metrics to a DataFrame of confusion matrix counts."""
    return counts.withColumns(
        {
            name: try_divide(_metric_numerator(name), _metric_denominator(name))
            for name in names
        }
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row of confusion matrix counts and all metrics for ``predicted_label`` against ``label``."""
    return with_metrics(predictions.agg(*label_outcome_counts()))


def with_report(metrics: DataFrame, title: Column) -> DataFrame:
    """Add a text ``report`` column listing accuracy, then per-class recall and precision."""
    display_names = {"accuracy": "accuracy"} | {
        f"{metric}_{index}": f"{metric} of {label}"
        for metric in ("recall", "precision")
        for index, label in enumerate(CLASSES)
    }
    lines = (
        concat(
            lit(f"  {display_name}: "),
            coalesce(col(name).cast("string"), lit("undefined")),
        )
        for name, display_name in display_names.items()
    )
    return metrics.withColumn("report", concat_ws("\n", title, *lines))


def compute_run_metrics(predictions: DataFrame) -> DataFrame:
    """Compute all metrics per training run, with the number of valid ``pairs`` and ``ignored`` rows."""
    valid_count = _metric_denominator("accuracy")
    return with_metrics(_count_outcomes_by_run(predictions)).select(
        "run_id",
        valid_count.alias("pairs"),
        (col("all_rows") - valid_count).alias("ignored"),
        *METRICS,
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return one row per run and ``actual`` class, even if the class is absent, with a column per predicted class."""
    cells = [("tn", "fp"), ("fn", "tp")]
    matrix_rows = array(
        *(
            struct(
                lit(label).alias("actual"),
                col(negative).alias("predicted_0"),
                col(positive).alias("predicted_1"),
            )
            for label, (negative, positive) in zip(CLASSES, cells, strict=True)
        )
    )
    return (
        _count_outcomes_by_run(predictions)
        .where(_metric_denominator("accuracy") > 0)
        .select("run_id", inline(matrix_rows))
    )


def sweep_thresholds(predictions: DataFrame) -> DataFrame:
    """Compute true and false positive counts and rates per run, using each distinct score as an inclusive threshold."""
    tp = col("positives_upto")
    fp = col("negatives_upto")
    return _compute_cumulative_score_counts(predictions).select(
        "run_id",
        col("probability").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        try_divide(tp, "positives_total").alias("recall"),
        try_divide(fp, "negatives_total").alias("false_alarm_rate"),
    )


def find_min_cost_thresholds(
    predictions: DataFrame, miss_cost: int = 5, false_alarm_cost: int = 1
) -> DataFrame:
    """Find the alarm threshold per run that minimizes the total cost of false negatives and false positives.

    Ties go to the threshold with fewer alarms. The threshold is null if raising no alarms is cheapest.
    """
    fn = col("positives_total") - col("positives_upto")
    fp = col("negatives_upto")
    candidate = struct(
        col("probability").alias("threshold"),
        fn.alias("missed"),
        fp.alias("false_alarms"),
        (fn * miss_cost + fp * false_alarm_cost).alias("cost"),
    )
    best_per_run = (
        _compute_cumulative_score_counts(predictions)
        .withColumn("choice", candidate)
        .groupBy("run_id")
        .agg(
            min_by("choice", struct("choice.cost", -col("probability"))).alias("best"),
            F.sum("positives").alias("due"),
        )
    )
    no_alarm_baseline = struct(
        lit(None).alias("threshold"),
        col("due").alias("missed"),
        lit(0).alias("false_alarms"),
        (col("due") * miss_cost).alias("cost"),
    )
    best = when(col("best.cost") < no_alarm_baseline["cost"], col("best")).otherwise(
        no_alarm_baseline
    )
    return best_per_run.withColumn("best", best).select("run_id", "best.*")


def calibration(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean score and observed Maintenance rate per run and zero-indexed score bin (``band``)."""
    bin_index = least(floor(col("probability") * num_bins), lit(num_bins - 1)).cast(
        "int"
    )
    return (
        _filter_valid_scores(predictions)
        .groupBy("run_id", bin_index.alias("band"))
        .agg(
            F.count("*").alias("cases"),
            avg("probability").alias("mean_probability"),
            avg("label").alias("maintenance_share"),
        )
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute the exact area under the ROC curve (ties count as half) and the Brier score per run."""
    positives = col("positives")
    negatives = col("negatives")
    score = col("probability")
    concordant_pairs = negatives * (col("positives_upto") - positives / 2)
    squared_errors = positives * (1 - score) * (1 - score) + negatives * score * score
    return (
        _compute_cumulative_score_counts(predictions)
        .groupBy("run_id")
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            try_divide(
                F.sum(concordant_pairs),
                F.sum(positives).cast("double") * F.sum(negatives),
            ).alias("auc"),
            (F.sum(squared_errors) / F.sum(positives + negatives)).alias("brier"),
        )
    )


def compute_bootstrap_intervals(
    predictions: DataFrame, confidence_level: float = 0.95
) -> DataFrame:
    """Compute bootstrap confidence intervals per run for accuracy and for Maintenance recall and precision.

    When a metric's cases are resampled with replacement, the number of correct predictions is binomial. The bounds
    are taken from that distribution, which is the limit of infinite resampling without its cost or noise.
    """
    metric_counts = array(
        *(
            struct(
                lit(name).alias("metric"),
                _metric_numerator(name).alias("right"),
                _metric_denominator(name).alias("cases"),
            )
            for name in ALARM_METRICS
        )
    )
    cases = col("cases")
    estimate = col("right") / cases
    quantiles = {"low": (1 - confidence_level) / 2, "high": (1 + confidence_level) / 2}
    defined_metrics = (
        _count_outcomes_by_run(predictions)
        .select("run_id", inline(metric_counts))
        .where(cases > 0)
    )
    return defined_metrics.select(
        "run_id",
        "metric",
        "cases",
        estimate.alias("estimate"),
        *(
            (_binomial_quantile(cases, estimate, quantile) / cases).alias(bound)
            for bound, quantile in quantiles.items()
        ),
    )


def _binomial_quantile(trials: Column, p: Column, quantile: float) -> Column:
    """Approximate a binomial quantile to within one count, using a normal with Cornish-Fisher skewness correction."""
    z = NormalDist().inv_cdf(quantile)
    count = trials * p + z * sqrt(trials * p * (1 - p)) + (1 - 2 * p) * (z * z - 1) / 6
    clamped = least(greatest(F.round(count), lit(0)), trials)
    return when(p.isin(0.0, 1.0), trials * p).otherwise(clamped)


def _metric_numerator(metric: str) -> Column:
    return expr(" + ".join(METRICS[metric][0]))


def _metric_denominator(metric: str) -> Column:
    correct, incorrect = METRICS[metric]
    return expr(" + ".join(correct + incorrect))


def _count_outcomes_by_run(predictions: DataFrame) -> DataFrame:
    counts = outcome_counts(col("label"), col("prediction"))
    return predictions.groupBy("run_id").agg(F.count("*").alias("all_rows"), *counts)


def _filter_valid_scores(predictions: DataFrame) -> DataFrame:
    return predictions.where(
        col("label").isin(0.0, 1.0) & col("probability").between(0.0, 1.0)
    )


def _compute_cumulative_score_counts(predictions: DataFrame) -> DataFrame:
    """Count positives and negatives per run and distinct score, with running totals in descending score order."""
    counts = (
        _filter_valid_scores(predictions)
        .groupBy("run_id", "probability")
        .agg(
            count_if(col("label") == 1).alias("positives"),
            count_if(col("label") == 0).alias("negatives"),
        )
    )
    return with_running_totals(
        counts, ["run_id"], [desc("probability")], ["positives", "negatives"]
    )
