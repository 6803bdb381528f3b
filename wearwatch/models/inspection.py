"""Inspect and evaluate saved decision trees on labelled data.

A tree's prediction depends only on which bin between its split thresholds each value falls into. Each analysis
therefore counts rows by label and bin combination, then applies the trees to these aggregates, whose number is
bounded regardless of the input row count.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    rank,
    struct,
    try_divide,
    when,
)

from wearwatch.domain import CLASSES, FEATURES, MODEL_TYPES
from wearwatch.functions.dates import explode_offsets
from wearwatch.functions.labels import is_maintenance
from wearwatch.models.tree import Tree, with_leaves
from wearwatch.operators.metrics import ALARM_METRICS, OUTCOMES, with_metrics
from wearwatch.sources.scratch import create_small_dataframe

_BOUND_COLUMNS = [
    f"{feature}_{suffix}" for feature in FEATURES for suffix in ("above", "upto")
]


def compute_leaf_coverage(df: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Return the rule, training counts and matching row counts for every leaf, including leaves no row reaches."""
    bin_edges = _get_bin_edges(trees)
    leaf_counts_df = (
        with_leaves(
            _count_binned_rows(df, bin_edges),
            [_to_binned_tree(tree, bin_edges) for tree in trees],
        )
        .groupBy("model_id", "node_no")
        .agg(
            F.sum("n").alias("seen_rows"),
            F.sum(when(is_maintenance(), col("n"))).alias("maintenance_rows"),
        )
    )
    leaves_df = create_small_dataframe(
        df.sparkSession,
        [
            {
                "model_id": tree.model_id,
                "node_no": route.end.node_no,
                "depth": route.depth,
                "predicted_label": CLASSES[route.end.alarm],
                "train_rows": sum(route.end.class_counts),
                "train_share": route.end.probability,
                **dict(
                    zip(
                        _BOUND_COLUMNS,
                        (bound for name in FEATURES for bound in route.bounds(name)),
                        strict=True,
                    )
                ),
            }
            for tree in trees
            for route in tree.leaves()
        ],
        "model_id bigint, node_no int, depth int, predicted_label string, train_rows bigint, train_share double, "
        + ", ".join(f"{bound} double" for bound in _BOUND_COLUMNS),
    )
    return leaves_df.join(leaf_counts_df, ["model_id", "node_no"], "left").fillna(
        0, ["seen_rows", "maintenance_rows"]
    )


def extract_leaf_rules(df: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Return each leaf's decision rule as one interval per feature, with the number of rows it covers."""
    return compute_leaf_coverage(df, trees).select(
        "model_id",
        "node_no",
        "depth",
        *_BOUND_COLUMNS,
        "predicted_label",
        col("seen_rows").alias("covered_rows"),
    )


def compare_leaf_outcomes(df: DataFrame, tree: Tree) -> DataFrame:
    """Compare each leaf's Maintenance rate in the training data with its rate in ``df``."""
    return compute_leaf_coverage(df, [tree]).select(
        "node_no",
        "train_rows",
        "train_share",
        "seen_rows",
        "maintenance_rows",
        try_divide("maintenance_rows", "seen_rows").alias("seen_share"),
    )


def compare_trees(df: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Return each tree's confusion matrix, metrics and rank (``place``) by correct predictions on the same data."""
    class_counts = [col("seen_rows") - col("maintenance_rows"), col("maintenance_rows")]
    confusion_counts = (
        F.sum(
            when(
                col("predicted_label") == CLASSES[predicted], class_counts[actual]
            ).otherwise(0)
        ).alias(name)
        for name, (actual, predicted) in OUTCOMES.items()
    )
    metrics_df = with_metrics(
        compute_leaf_coverage(df, trees).groupBy("model_id").agg(*confusion_counts),
        ALARM_METRICS,
    )
    # The unpartitioned window is safe because there is only one row per tree.
    return metrics_df.withColumn(
        "place", rank().over(Window.orderBy((col("tn") + col("tp")).desc()))
    )


def compute_permutation_importance(df: DataFrame, tree: Tree) -> DataFrame:
    """Compute the tree's accuracy with each feature permuted, averaged exactly over all permutations.

    Each aggregated row is scored with every bin of the permuted feature. A random permutation assigns a bin with
    probability equal to its fraction of the rows, so no rows actually need to be permuted.
    """
    bin_edges = _get_bin_edges([tree])
    feature_bins = array(
        *(
            struct(
                lit(name).alias("feature"),
                col(name).alias("own_band"),
                lit(len(edges) - 2).alias("top"),
            )
            for name, edges in bin_edges.items()
        )
    )
    permuted_cols = {
        name: when(col("feature") == name, col("band")).otherwise(col(name))
        for name in FEATURES
    }
    exploded_df = (
        _count_binned_rows(df, bin_edges)
        .select("*", inline(feature_bins))
        .withColumn("band", explode_offsets(0, col("top")))
    )
    is_correct = (_to_binned_tree(tree, bin_edges).alarm() == is_maintenance()).cast(
        "int"
    )
    is_original_bin = (col("band") == col("own_band")).cast("int")
    bin_stats_df = (
        exploded_df.withColumns(permuted_cols)
        .groupBy("feature", "band")
        .agg(
            F.sum(is_original_bin * col("n")).alias("rows"),
            F.sum(is_original_bin * is_correct * col("n")).alias("correct"),
            F.sum(is_correct * col("n")).alias("correct_if_dealt"),
            F.sum("n").alias("all_rows"),
        )
    )
    bin_probability, permuted_accuracy = (
        col(name) / col("all_rows") for name in ("rows", "correct_if_dealt")
    )
    importance_df = bin_stats_df.groupBy("feature").agg(
        F.sum("rows").alias("usable_rows"),
        (F.sum("correct") / F.sum("rows")).alias("accuracy"),
        F.sum(bin_probability * permuted_accuracy).alias("shuffled_accuracy"),
    )
    feature_names_df = create_small_dataframe(
        df.sparkSession, [{"feature": name} for name in FEATURES], "feature string"
    )
    return feature_names_df.join(importance_df, "feature", "left").fillna(
        0, ["usable_rows"]
    )


def _get_bin_edges(trees: Sequence[Tree]) -> dict[str, list[float]]:
    """Return bin edges per feature: one just above each threshold, plus one at 1 to guarantee at least two bins."""

    def get_feature_edges(feature: str) -> list[float]:
        edges = {
            math.nextafter(threshold, math.inf)
            for tree in trees
            for threshold in tree.thresholds(feature)
        }
        return sorted(edges | {-math.inf, 1.0, math.inf})

    return {feature: get_feature_edges(feature) for feature in FEATURES}


def _count_binned_rows(
    df: DataFrame, bin_edges: Mapping[str, list[float]]
) -> DataFrame:
    """Replace feature values with bin indices and return the row count ``n`` per label and bin combination."""
    input_cols = {
        f"{name}_value": col(name).cast(data_type)
        for name, data_type in MODEL_TYPES.items()
    }
    bucketizer = Bucketizer(
        inputCols=list(input_cols),
        outputCols=FEATURES,
        splitsArray=[bin_edges[name] for name in FEATURES],
    )
    binned_df = bucketizer.transform(df.withColumns(input_cols).drop(*FEATURES))
    return binned_df.groupBy("label", *FEATURES).agg(count("*").alias("n"))


def _to_binned_tree(tree: Tree, bin_edges: Mapping[str, list[float]]) -> Tree:
    """Return an equivalent tree for binned features, replacing each threshold with the index of the bin it ends."""
    nodes = (route.end for route in tree.routes)
    return Tree(
        tree.model_id,
        (
            (
                n
                if n.is_leaf
                else replace(
                    n, threshold=bisect_right(bin_edges[n.feature], n.threshold) - 1
                )
            )
            for n in nodes
        ),
    )
