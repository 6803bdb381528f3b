"""Score aircraft-days and user requests with a saved model."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    row_number,
    try_divide,
    when,
)

from wearwatch.domain import (
    AIRCRAFT_DAY,
    BAD_DAY,
    CLASSES,
    NO_SENSOR,
    NO_UTILIZATION,
    OK,
    UTILIZATION_COLUMNS,
)
from wearwatch.functions.dates import parse_day
from wearwatch.functions.labels import is_maintenance, to_label
from wearwatch.functions.numbers import null_to_zero
from wearwatch.models.tree import Tree
from wearwatch.operators.matrix import deduplicate_usage, build_feature_rows
from wearwatch.operators.skew import with_running_totals, splittable_join
from wearwatch.sources.scratch import checkpoint_rows, create_small_dataframe


class Model(Protocol):
    """Prediction interface for a tree or any other saved model."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``predicted_label`` to a DataFrame with the four feature columns."""


def most_severe_label() -> Column:
    """Return an aggregate expression that yields Maintenance if any row in the group is predicted Maintenance."""
    return to_label(bool_or(is_maintenance("predicted_label")))


def score_aircraft_days(
    features: DataFrame, model: Model, *passthrough_cols: str
) -> DataFrame:
    """Score each aircraft-day by its highest-risk utilization row, retaining the day-level ``passthrough_cols``."""
    grouped = model.predict(features).groupBy(*AIRCRAFT_DAY, *passthrough_cols)
    return grouped.agg(
        F.max("probability").alias("probability"),
        most_severe_label().alias("predicted_label"),
    )


def parse_request_day(requests: DataFrame) -> DataFrame:
    """Replace the user-entered ``day_text`` with ``day``, which is null unless the text is a valid ddmmyy date."""
    return requests.withColumn("day", parse_day(col("day_text"))).drop("day_text")


def filter_requested_rows(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter to requested aircraft-days without duplicating rows, and add a ``requests`` count."""
    request_counts = requests.groupBy(*AIRCRAFT_DAY).agg(count("*").alias("requests"))
    return splittable_join(df, request_counts, AIRCRAFT_DAY).select(
        *df.columns, "requests"
    )


def build_daily_responses(
    usage: DataFrame, means: DataFrame, model: Model
) -> DataFrame:
    """Build a response for every aircraft-day with utilization: ``ok`` with a label, or ``no_sensor``."""
    return _build_responses(
        build_feature_rows(usage, means, "left"), model, AIRCRAFT_DAY
    )


def score_requests(
    requests: DataFrame, responses: DataFrame, join_keys: list[str] = AIRCRAFT_DAY
) -> DataFrame:
    """Join each parsed request to its aircraft-day's response, falling back to ``bad_day`` or ``no_utilization``.

    Each aircraft-day is scored once, however often it is requested. ``requests`` may be a streaming DataFrame.
    """
    fallback_status = when(col("day").isNull(), BAD_DAY).otherwise(NO_UTILIZATION)
    return splittable_join(requests, responses, join_keys, "left").select(
        *requests.columns,
        coalesce("status", fallback_status).alias("status"),
        "predicted_label",
    )


def score_requests_as_of(
    requests: DataFrame, usage: DataFrame, flights: DataFrame, model: Model
) -> DataFrame:
    """Like `score_requests`, but use only the utilization rows and flight files available as of each ``requested_at``.

    Each day's files and requests are unioned into one timeline with running totals, which avoids a range join.
    """
    as_of_keys = [*AIRCRAFT_DAY, "requested_at"]
    file_arrivals = flights.select(
        *AIRCRAFT_DAY, col("modified_at").alias("requested_at"), "readings", "value_sum"
    )
    request_times = requests.select(*as_of_keys, lit(True).alias("asked")).dropna()
    timeline = (
        file_arrivals.unionByName(request_times, allowMissingColumns=True)
        .groupBy(*as_of_keys)
        .agg(
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in ("readings", "value_sum")
            ),
            F.max("asked").alias("asked"),
        )
    )
    running_totals = with_running_totals(
        timeline, AIRCRAFT_DAY, ["requested_at"], ["readings", "value_sum"]
    ).where("asked")
    means = running_totals.select(
        *as_of_keys, try_divide("value_sum_upto", "readings_upto").alias("sensor_avg")
    )
    usage_versions = usage.groupBy(*AIRCRAFT_DAY, *UTILIZATION_COLUMNS).agg(
        F.min("loaded_at").alias("loaded_at")
    )
    features = splittable_join(means, usage_versions, AIRCRAFT_DAY).where(
        "loaded_at <= requested_at"
    )
    return score_requests(
        requests, _build_responses(features, model, as_of_keys), as_of_keys
    )


def check_data_readiness(
    requests: DataFrame, usage: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return each request's status as of its request time, and when both inputs first became available."""
    usage_arrivals = usage.groupBy(*AIRCRAFT_DAY).agg(
        F.min("loaded_at").alias("logged_at")
    )
    sensor_arrivals = flights.groupBy(*AIRCRAFT_DAY).agg(
        F.min("modified_at").alias("recorded_at")
    )
    has_usage, has_sensor_data = (
        col(ts_col) <= col("requested_at") for ts_col in ("logged_at", "recorded_at")
    )
    status = (
        when(col("day").isNull(), BAD_DAY)
        .when(has_usage & has_sensor_data, OK)
        .when(has_usage, NO_SENSOR)
        .otherwise(NO_UTILIZATION)
    )
    return splittable_join(
        requests,
        usage_arrivals.join(sensor_arrivals, AIRCRAFT_DAY, "left"),
        AIRCRAFT_DAY,
        "left",
    ).select(
        "request_id",
        *AIRCRAFT_DAY,
        "requested_at",
        status.alias("status_when_asked"),
        when(
            col("recorded_at").isNotNull(), greatest("logged_at", "recorded_at")
        ).alias("answerable_at"),
    )


def explain(usage: DataFrame, means: DataFrame, tree: Tree) -> DataFrame:
    """Return the decision path, the features tested along it and the prediction for each distinct feature row."""
    leaves = create_small_dataframe(
        usage.sparkSession,
        [
            {
                "leaf": path.end.node_no,
                "node_path": path.node_numbers,
                "features_used": path.features,
                "predicted_label": CLASSES[path.end.alarm],
            }
            for path in tree.leaves()
        ],
        "leaf int, node_path array<int>, features_used array<string>, predicted_label string",
    )
    leaf_assignments = build_feature_rows(deduplicate_usage(usage), means).withColumn(
        "leaf", tree.leaf()
    )
    return leaf_assignments.join(leaves, "leaf", "left").select(
        *AIRCRAFT_DAY,
        *UTILIZATION_COLUMNS,
        "node_path",
        "leaf",
        "features_used",
        "predicted_label",
    )


def rank_aircraft_by_day(scores: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` aircraft by probability, with the number of aircraft scored that day.

    Spark pushes the rank limit below the shuffle, so each task shuffles at most ``top_n`` rows per
    day, even for skewed days.
    """
    scores = checkpoint_rows(scores)
    rank_window = Window.partitionBy("day").orderBy(desc("probability"), "aircraft")
    top_aircraft = scores.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= top_n
    )
    daily_counts = scores.groupBy("day").agg(count("*").alias("scored_aircraft"))
    return top_aircraft.join(daily_counts, "day").select(
        "day", "place", "aircraft", "probability", "predicted_label", "scored_aircraft"
    )


def _build_responses(
    features: DataFrame, model: Model, group_keys: list[str]
) -> DataFrame:
    has_sensor_data = count("sensor_avg") > 0
    return (
        model.predict(features)
        .groupBy(*group_keys)
        .agg(
            when(has_sensor_data, OK).otherwise(NO_SENSOR).alias("status"),
            when(has_sensor_data, most_severe_label()).alias("predicted_label"),
        )
    )
