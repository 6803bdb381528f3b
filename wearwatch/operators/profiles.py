"""Feature and flight distribution profiling: per-class statistics, drift and optimal binary splits.

Exact statistics are computed by counting rows per distinct value, then taking running totals over those counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    percentile_approx,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from wearwatch.domain import FEATURES, MAX_BINS, MODEL_TYPES
from wearwatch.functions.dates import truncate_to_month
from wearwatch.functions.labels import is_maintenance
from wearwatch.operators.skew import with_running_totals
from wearwatch.sources.scratch import checkpoint_rows

# Scale values down before summing to avoid overflow. Dividing by a power of two loses no precision.
_MASS_SCALE = 2.0**64


def profile_by_label(df: DataFrame) -> DataFrame:
    """Compute class size and share, mean, sample standard deviation, range and exact median per label and feature."""
    counts = (
        _unpivot_features(df, "label")
        .groupBy("label", "feature", "value")
        .agg(F.count("*").alias("n"))
    )
    weighted = counts.withColumn("mass", col("n") * col("value"))
    cumulative = with_running_totals(
        weighted, ["label", "feature"], ["value"], ["n", "mass"]
    )
    deviation = col("value") - col("mass_total") / col("n_total")
    profile = cumulative.groupBy("label", "feature").agg(
        F.sum("n").alias("row_count"),
        (F.sum("mass") / F.sum("n")).alias("mean_value"),
        sqrt(try_divide(F.sum(col("n") * deviation * deviation), F.sum("n") - 1)).alias(
            "stddev_value"
        ),
        F.min("value").alias("min_value"),
        F.min(when(col("n_upto") * 2 >= col("n_total"), col("value"))).alias(
            "median_value"
        ),
        F.max("value").alias("max_value"),
    )
    label_share = col("row_count") / F.sum("row_count").over(
        Window.partitionBy("feature")
    )
    return profile.select(
        *profile.columns[:3], label_share.alias("label_share"), *profile.columns[3:]
    )


def compute_feature_drift(baseline: DataFrame, features: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the baseline per month and feature.

    A month's empirical CDF only steps at that month's own values, so the maximum distance occurs at or
    just below one of them. The baseline CDF is therefore computed once instead of once per month.
    """
    monthly_values = _unpivot_features(
        features.withColumn("month", truncate_to_month("day")), "month"
    )
    counts = (
        monthly_values.unionByName(
            _unpivot_features(baseline), allowMissingColumns=True
        )
        .groupBy("feature", "value", "month")
        .agg(F.count("*").alias("n"))
    )
    is_baseline = col("month").isNull()
    counts_by_value = counts.groupBy("feature", "value").agg(
        F.sum(when(is_baseline, col("n")).otherwise(0)).alias("base"),
        collect_list(when(~is_baseline, struct("month", "n"))).alias("one_per_month"),
    )
    weighted = counts_by_value.withColumn(
        "base_mass", when(col("base") > 0, col("base") * col("value"))
    )
    baseline_cumulative = with_running_totals(
        weighted, ["feature"], ["value"], ["base", "base_mass"]
    )
    monthly_cumulative = with_running_totals(
        baseline_cumulative.select("*", inline("one_per_month")).drop("one_per_month"),
        ["month", "feature"],
        ["value"],
        ["n"],
    )

    def cdf_distance(month_count: Column, baseline_count: Column) -> Column:
        return F.abs(
            month_count / col("n_total") - try_divide(baseline_count, col("base_total"))
        )

    distance_at_value = cdf_distance(col("n_upto"), col("base_upto"))
    distance_below_value = cdf_distance(
        col("n_upto") - col("n"), col("base_upto") - col("base")
    )
    return monthly_cumulative.groupBy("month", "feature").agg(
        F.sum("n").alias("month_rows"),
        (F.sum(col("n") * col("value")) / F.sum("n")).alias("month_mean"),
        F.max(try_divide("base_mass_total", "base_total")).alias("baseline_mean"),
        F.max(greatest(distance_at_value, distance_below_value)).alias("distance"),
    )


def find_split_candidates(
    df: DataFrame, bins: int = MAX_BINS, accuracy: int = 5000
) -> DataFrame:
    """Find equal-frequency bin boundaries for each feature, with a relative rank error of 1 / ``accuracy``."""
    probabilities = [i / bins for i in range(1, bins)]
    quantiles = (
        _unpivot_features(df)
        .groupBy("feature")
        .agg(
            F.count("*").alias("usable_rows"),
            percentile_approx("value", probabilities, accuracy).alias("cuts"),
        )
    )
    candidates = quantiles.select(
        "*", posexplode("cuts").alias("position", "cut_value")
    )
    return candidates.select(
        "feature", (col("position") + 1).alias("cut_no"), "usable_rows", "cut_value"
    )


def find_best_gini_splits(df: DataFrame) -> DataFrame:
    """Find the exact split that minimizes Gini impurity for each feature; ties go to the smallest value."""
    counts = (
        _unpivot_features(df, "label")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("n"), count_if(is_maintenance()).alias("hits"))
    )
    candidates = with_running_totals(
        counts, ["feature"], ["value"], ["n", "hits"]
    ).where("n_upto < n_total")
    split_counts = {
        "left_rows": col("n_upto"),
        "left_maintenance": col("hits_upto"),
        "right_rows": col("n_total") - col("n_upto"),
        "right_maintenance": col("hits_total") - col("hits_upto"),
    }
    left_n, left_positives, right_n, right_positives = (
        count.cast("double") for count in split_counts.values()
    )
    # Use a single division of whole numbers so that equally good splits get exactly the same impurity.
    numerator = (
        left_positives * (left_n - left_positives) * right_n
        + right_positives * (right_n - right_positives) * left_n
    )
    impurity = 2 * numerator / (left_n * right_n * (left_n + right_n))
    scored_split = struct(
        impurity.alias("impurity"),
        "value",
        *(n.alias(name) for name, n in split_counts.items())
    )
    best_splits = (
        candidates.groupBy("feature")
        .agg(F.min(scored_split).alias("best"))
        .select("feature", "best.*")
    )
    return best_splits.select(
        "feature", col("value").alias("split_value"), "impurity", *split_counts
    )


def cluster_flight_regimes(flights: DataFrame) -> DataFrame:
    """Assign flights to a normal or raised regime using exact k-means clustering (k=2) on ``value_mean``.

    In one dimension, the optimal clustering is the threshold split that maximizes the between-cluster sum of
    squares. Running totals score every split in one pass, without iteration. To stay numerically stable with
    extreme outliers, each side is summed from its own end and splits are compared by the root of that sum of squares.
    """
    flights = checkpoint_rows(flights.select("path", "value_mean"))
    scaled_sum = F.sum(col("value_mean") / _MASS_SCALE).alias("mass")
    counts = flights.groupBy("value_mean").agg(F.count("*").alias("n"), scaled_sum)
    candidates = with_running_totals(
        counts, [], ["value_mean"], ["n", "mass"], after=["mass"]
    )
    normal_count = col("n_upto")
    raised_count = col("n_total") - col("n_upto")
    normal_centroid = col("mass_upto") / normal_count
    raised_centroid = try_divide("mass_after", raised_count)
    scored_split = struct(
        (raised_centroid - normal_centroid) * sqrt(normal_count) * sqrt(raised_count),
        col("value_mean").alias("cut"),
        (normal_centroid * _MASS_SCALE).alias("normal"),
        (raised_centroid * _MASS_SCALE).alias("raised"),
    )
    with_best_split = flights.withColumn(
        "best", candidates.agg(F.max(scored_split)).scalar()
    )
    is_normal = col("value_mean") <= col("best.cut")
    return with_best_split.select(
        "path",
        "value_mean",
        when(is_normal, "normal").otherwise("raised").alias("regime"),
        when(is_normal, col("best.normal"))
        .otherwise(col("best.raised"))
        .alias("centre"),
    )


def _unpivot_features(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot features into ``feature`` and ``value``, casting each to its model input type and then to double."""
    feature_cols = (
        col(name).cast(MODEL_TYPES[name]).cast("double").alias(name)
        for name in FEATURES
    )
    return df.select(*id_cols, *feature_cols).unpivot(
        list(id_cols), FEATURES, "feature", "value"
    )
