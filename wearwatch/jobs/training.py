"""Jobs that train, evaluate and save models."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import Classifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, count_if, expr, lit, pmod, when

from wearwatch.domain import MAX_DEPTH, SEED, TEST_FRACTION
from wearwatch.jobs.matrix import MatrixOptions, build_labelled_rows
from wearwatch.models import registry, validation
from wearwatch.models.logistic import fit_logistic_regression
from wearwatch.models.training import (
    DEFAULT_LAYOUT,
    Layout,
    build_decision_tree,
    fit,
    predict,
    build_random_forest,
)
from wearwatch.operators import metrics, training_rows
from wearwatch.operators.training_rows import TEST, TRAIN
from wearwatch.session import in_parallel
from wearwatch.sources.matrix_csv import MatrixCsv, write_matrix_csv
from wearwatch.sources.outputs import (
    mark_unversioned,
    write_quarantine,
    write_report,
    write_table,
)
from wearwatch.sources.scratch import cached, checkpoint_rows, create_small_dataframe
from wearwatch.sources.tables import (
    ARCHIVED_MATRIX,
    EVALUATION_PAIRS,
    FleetSources,
    Source,
)

CANDIDATE_DEPTHS = (2, 5, 8)
DISTINCT_ROWS = MatrixOptions(distinct=True)


def train_and_evaluate(
    spark: SparkSession,
    matrix: Source,
    model_location: str,
    report_location: str,
    *,
    max_depth: int = MAX_DEPTH,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Train a decision tree on a random split of the matrix, evaluate it on the holdout set and save it.

    Writes ``metrics`` (the returned row), ``text`` (the human-readable report) and ``quarantine`` (the rejected
    rows) under ``report_location``.
    """
    with cached(_read_with_split(spark, matrix, test_share, seed)) as validated_df:
        usable_df = training_rows.filter_usable_rows(validated_df)
        model = fit(
            build_decision_tree(max_depth, seed), usable_df.where(_in_split(TRAIN))
        )
        metrics_df, *_ = in_parallel(
            spark,
            lambda: _write_report(
                _holdout_metrics(model, usable_df), "Decision tree", report_location
            ),
            lambda: _save_with_metadata(spark, model, matrix, model_location),
            lambda: write_quarantine(
                training_rows.get_rejected_rows(validated_df),
                f"{report_location}/quarantine",
            ),
        )
    return metrics_df


def train_on_fleet(
    spark: SparkSession,
    sources: FleetSources,
    matrix_location: str,
    model_location: str,
    classifier: Classifier,
    layout: Layout = DEFAULT_LAYOUT,
    options: MatrixOptions = DISTINCT_ROWS,
) -> None:
    """Fit the given classifier on the full fleet matrix and export both for downstream tools.

    The CSV matrix and the model are written unversioned to the given locations, which must not already exist.
    """
    with cached(build_labelled_rows(spark, sources, options)) as matrix_df:
        model = fit(classifier, matrix_df, layout)
        write_matrix_csv(
            matrix_df, mark_unversioned(matrix_location), options.drop_tail
        )
    registry.save_model(
        spark, model, mark_unversioned(model_location), drop_tail=options.drop_tail
    )


def split_matrix(
    spark: SparkSession, matrix: Source, output: str, seed: int = SEED
) -> DataFrame:
    """Write the usable rows with their features to ``output``, partitioned into train and test sets."""
    usable_df = training_rows.filter_usable_rows(
        _read_with_split(spark, matrix, seed=seed)
    )
    return write_table(usable_df, output, partition_by="part")


def publish_final_tree(
    spark: SparkSession, matrix: Source, model_location: str, nodes_location: str
) -> DataFrame:
    """Fit a decision tree on all usable rows, save it and write its nodes as a table."""
    with cached(training_rows.filter_usable_rows(_read(spark, matrix))) as usable_df:
        _save_with_metadata(
            spark, fit(build_decision_tree(), usable_df), matrix, model_location
        )
    tree = registry.load_tree(spark, model_location)
    return registry.write_nodes(spark, tree, nodes_location, _drops_tail(spark, matrix))


def predict_after_reload(
    spark: SparkSession, matrix: Source, model_location: str
) -> DataFrame:
    """Train and save a decision tree, then score every usable row with both the reloaded and the original model."""
    usable_df = checkpoint_rows(
        training_rows.filter_usable_rows(_read_with_split(spark, matrix))
    )
    model = fit(build_decision_tree(), usable_df.where(_in_split(TRAIN)))
    _save_with_metadata(spark, model, matrix, model_location)
    predictions_df = predict(
        registry.load_model(spark, model_location),
        predict(model, usable_df, prefix="unsaved_"),
    )
    predictions_match = expr(
        "probability = unsaved_probability AND predicted_label = unsaved_predicted_label"
    )
    return predictions_df.select(
        "row_id",
        "label",
        "part",
        "probability",
        "predicted_label",
        predictions_match.alias("same_after_reload"),
    )


def choose_depth(
    spark: SparkSession,
    matrix: Source,
    model_location: str,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    num_folds: int = 3,
) -> DataFrame:
    """Select the tree depth by cross-validation, then refit on all usable rows and save the model."""
    with cached(training_rows.filter_usable_rows(_read(spark, matrix))) as usable_df:
        best_depth, cv_results_df = validation.cross_validate_depth(
            usable_df, depths, num_folds
        )
        _save_with_metadata(
            spark,
            fit(build_decision_tree(best_depth), usable_df),
            matrix,
            model_location,
        )
    return cv_results_df


def train_challenger(
    spark: SparkSession, matrix: Source, model_location: str, report_location: str
) -> DataFrame:
    """Train and save a random forest, evaluating it on the rows whose ``row_id`` modulo 10 is 7, 8 or 9.

    Writes the returned ``predictions``, their ``metrics`` and the ``text`` report under ``report_location``.
    """
    is_holdout = pmod("row_id", lit(10)) >= 7
    with cached(training_rows.filter_usable_rows(_read(spark, matrix))) as usable_df:
        model = fit(build_random_forest(), usable_df.where(~is_holdout))
        predictions_df = predict(model, usable_df.where(is_holdout)).select(
            "row_id", "label", "probability", "predicted_label"
        )
        saved_predictions_df, _ = in_parallel(
            spark,
            lambda: write_table(predictions_df, f"{report_location}/predictions"),
            lambda: _save_with_metadata(spark, model, matrix, model_location),
        )
    _write_report(
        metrics.evaluate(saved_predictions_df), "Random forest", report_location
    )
    return saved_predictions_df


def fit_baseline(spark: SparkSession, matrix: Source, output: str) -> DataFrame:
    """Fit a logistic regression on all usable rows and write its weights and log loss to ``output``."""
    with cached(training_rows.filter_usable_rows(_read(spark, matrix))) as usable_df:
        return write_table(fit_logistic_regression(usable_df), output)


def retrain_and_promote(
    matrix: DataFrame,
    test_start_date: date,
    model_location: str,
    report_location: str,
    drop_tail: bool = True,
) -> DataFrame:
    """Train a candidate model on the labels known before ``test_start_date`` and evaluate it from that date onward.

    ``matrix`` must have aircraft and day columns, like the stored matrix, and sensor means computed with the given
    ``drop_tail`` setting. The candidate replaces the model at ``model_location`` only if it classifies more test
    rows correctly. The comparison is written to ``report_location``.
    """
    spark = matrix.sparkSession
    current_model = registry.load_for_scoring(spark, model_location)
    current_model.require_rule(drop_tail)
    candidate_model, comparison = validation.evaluate_challenger(
        current_model, checkpoint_rows(matrix), test_start_date
    )
    result = {
        **comparison._asdict(),
        "promoted": comparison.candidate_correct > comparison.current_correct,
    }
    if result["promoted"]:
        registry.save_model(
            spark,
            candidate_model,
            model_location,
            current_model.model_id + 1,
            drop_tail=drop_tail,
        )
    schema = "train_rows bigint, test_rows bigint, current_correct bigint, candidate_correct bigint, promoted boolean"
    return write_table(create_small_dataframe(spark, [result], schema), report_location)


def report_runs(
    spark: SparkSession, evaluation_pairs: Source, output: str
) -> DataFrame:
    """Write the metrics of past training runs to ``output/metrics`` and a text report to ``output/text``."""
    metrics_df = write_table(
        metrics.compute_run_metrics(EVALUATION_PAIRS.read(spark, evaluation_pairs)),
        f"{output}/metrics",
    )
    report_df = metrics.with_report(metrics_df, concat(lit("Run "), "run_id"))
    write_report(report_df.sortWithinPartitions("run_id"), f"{output}/text")
    return metrics_df


def _save_with_metadata(
    spark: SparkSession, model: PipelineModel, matrix: Source, location: str
) -> None:
    """Save a model with the ``drop_tail`` setting of its training matrix."""
    registry.save_model(spark, model, location, drop_tail=_drops_tail(spark, matrix))


def _drops_tail(spark: SparkSession, matrix: Source) -> bool:
    return not isinstance(matrix, MatrixCsv) or matrix.drops_tail(spark)


def _read(spark: SparkSession, matrix: Source) -> DataFrame:
    return training_rows.validate_rows(ARCHIVED_MATRIX.read(spark, matrix))


def _read_with_split(
    spark: SparkSession,
    matrix: Source,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Read and split the matrix: by row ID for tables, by position for CSV, which has no stable IDs across exports."""
    split_fn = (
        training_rows.positional_split
        if isinstance(matrix, MatrixCsv)
        else training_rows.random_split
    )
    return split_fn(_read(spark, matrix), test_share, seed)


def _in_split(split_name: str) -> Column:
    return col("part") == split_name


def _holdout_metrics(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Compute row counts and test metrics in one pass. Training predictions are nulled so the metrics exclude them."""
    predictions_df = predict(model, df).withColumn(
        "predicted_label", when(_in_split(TEST), col("predicted_label"))
    )
    row_counts = [
        count("*").alias("usable_rows"),
        count_if(_in_split(TRAIN)).alias("train_rows"),
    ]
    return metrics.with_metrics(
        predictions_df.agg(*row_counts, *metrics.label_outcome_counts())
    )


def _write_report(metrics_df: DataFrame, model_name: str, location: str) -> DataFrame:
    saved_metrics_df = write_table(metrics_df, f"{location}/metrics")
    write_report(
        metrics.with_report(saved_metrics_df, lit(f"{model_name} on held-out rows")),
        f"{location}/text",
    )
    return saved_metrics_df
