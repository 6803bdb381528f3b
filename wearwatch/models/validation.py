"""Evaluate training settings on held-out data."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, pmod, try_divide

from wearwatch.domain import HORIZON_DAYS
from wearwatch.functions.dates import truncate_to_month
from wearwatch.functions.labels import is_maintenance
from wearwatch.models.registry import SavedModel, load_tree, save_model
from wearwatch.models.training import build_decision_tree, fit, predict
from wearwatch.session import in_parallel
from wearwatch.sources.scratch import (
    checkpoint_rows,
    scratch_folder,
    create_small_dataframe,
)


def is_label_known_before(start: date, horizon_days: int = HORIZON_DAYS) -> Column:
    """Return whether a row's label is final before ``start``, so that training on it leaks no future data."""
    return col("day") <= start - timedelta(days=horizon_days)


class ChallengerResult(NamedTuple):
    """Results of evaluating the current model and a candidate on the same recent rows."""

    train_rows: int
    test_rows: int
    current_correct: int
    candidate_correct: int


def evaluate_challenger(
    current_model: SavedModel,
    df: DataFrame,
    test_from: date,
    horizon_days: int = HORIZON_DAYS,
    min_rows: int = 1,
) -> tuple[PipelineModel | None, ChallengerResult]:
    """Train a candidate on labels known before ``test_from`` and evaluate both models from that date onwards.

    The candidate is None if there are fewer than ``min_rows`` training rows. The input is read several times.
    """
    is_train = is_label_known_before(test_from, horizon_days)
    is_test = col("day") >= test_from
    correct_count = count_if(is_test & (col("predicted_label") == col("label")))
    counts = (
        current_model.predict(df)
        .agg(count_if(is_train), count_if(is_test), correct_count)
        .first()
    )
    if counts[0] < min_rows:
        return None, ChallengerResult(*counts, candidate_correct=0)
    candidate = fit(build_decision_tree(), df.where(is_train))
    return candidate, ChallengerResult(
        *counts, predict(candidate, df.where(is_test)).agg(correct_count).first()[0]
    )


def cross_validate_depth(
    df: DataFrame, depths: Sequence[int], num_folds: int
) -> tuple[int, DataFrame]:
    """Return the depth with the most correct predictions across folds (smallest on ties) and per-fold results.

    A row's fold is its ``row_id`` modulo ``num_folds``. Trees grow greedily from the root, so pruning the
    deepest tree yields the shallower ones: one fit and one evaluation pass per fold cover all depths.
    """
    spark = df.sparkSession

    def evaluate_fold(fold: int) -> list[dict]:
        is_test = pmod("row_id", lit(num_folds)) == fold
        with scratch_folder(spark, "fold") as model_path:
            save_model(
                spark,
                fit(build_decision_tree(max(depths)), df.where(~is_test)),
                model_path,
            )
            tree = load_tree(spark, model_path)
        correct_aggs = (
            count_if(is_test & (tree.cut_at(depth).alarm() == is_maintenance()))
            for depth in depths
        )
        train_rows, test_rows, *correct_counts = df.agg(
            count_if(~is_test), count_if(is_test), *correct_aggs
        ).first()
        return [
            {
                "max_depth": depth,
                "fold": fold,
                "train_rows": train_rows,
                "test_rows": test_rows,
                "correct": correct,
            }
            for depth, correct in zip(depths, correct_counts, strict=True)
        ]

    fold_results = in_parallel(
        spark, *(partial(evaluate_fold, fold) for fold in range(num_folds))
    )
    trials = [trial for fold in fold_results for trial in fold]
    best_depth = max(
        sorted(depths),
        key=lambda depth: sum(t["correct"] for t in trials if t["max_depth"] == depth),
    )
    results = create_small_dataframe(
        spark,
        trials,
        "max_depth int, fold int, train_rows bigint, test_rows bigint, correct bigint",
    )
    return best_depth, results.withColumns(
        {
            "accuracy": try_divide("correct", "test_rows"),
            "chosen": col("max_depth") == best_depth,
        }
    )


def backtest(
    matrix: DataFrame, months: Sequence[date], horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Score each month, given by its first day, with a tree trained on the labels known before it.

    Adds ``train_rows`` and ``predicted_label``. Months without training data are omitted.
    """
    matrix = checkpoint_rows(matrix)
    train_counts = matrix.agg(
        *(count_if(is_label_known_before(month, horizon_days)) for month in months)
    ).first()

    def backtest_month(month: date, train_rows: int) -> DataFrame:
        test_df = matrix.where(truncate_to_month("day") == month).withColumn(
            "train_rows", lit(train_rows).cast("bigint")
        )
        if not train_rows:
            return test_df.withColumn(
                "predicted_label", lit(None).cast("string")
            ).where(lit(False))
        model = fit(
            build_decision_tree(),
            matrix.where(is_label_known_before(month, horizon_days)),
        )
        return predict(model, test_df).drop("probability")

    tasks = (
        partial(backtest_month, month, count)
        for month, count in zip(months, train_counts, strict=True)
    )
    return reduce(DataFrame.unionByName, in_parallel(matrix.sparkSession, *tasks))
