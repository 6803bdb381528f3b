"""Model monitoring: evaluate a saved tree's predictions against actual outcomes.

Per-aircraft windows run over one row per day, so partition size is bounded by the date range, not flight volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    inline,
    lag,
    lit,
    struct,
    when,
)

from wearwatch.domain import AIRCRAFT_DAY, HORIZON_DAYS
from wearwatch.functions.dates import explode_offsets, format_month
from wearwatch.functions.labels import is_maintenance, to_label
from wearwatch.functions.numbers import null_to_zero
from wearwatch.models.tree import Tree
from wearwatch.operators.events import (
    count_daily_events,
    explode_warning_days,
    with_label,
)
from wearwatch.operators.metrics import (
    ALARM_METRICS,
    label_outcome_counts,
    with_metrics,
)
from wearwatch.operators.skew import splittable_join


def compute_accuracy_by_scope(
    scores: DataFrame, warning_window: DataFrame
) -> DataFrame:
    """Compute confusion counts and metrics for the scored days per aircraft, per month and fleet-wide."""
    scope_members = {
        "aircraft": col("aircraft"),
        "month": format_month("day"),
        "fleet": lit("all"),
    }
    scopes = array(
        *(
            struct(lit(scope).alias("scope"), member.alias("member"))
            for scope, member in scope_members.items()
        )
    )
    labelled_scores = with_label(scores, warning_window).select(
        "label", "predicted_label", inline(scopes)
    )
    return with_metrics(
        labelled_scores.groupBy("scope", "member").agg(*label_outcome_counts()),
        ALARM_METRICS,
    )


def compute_warning_lead_times(
    events: DataFrame, scores: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Classify each event as warned, missed or unobserved, and compute the lead time of its first alert."""
    event_days = count_daily_events(events).withColumn("event_day", col("day"))
    is_alert = is_maintenance("predicted_label")
    warning_stats = (
        explode_warning_days(event_days, horizon_days)
        .join(scores, AIRCRAFT_DAY)
        .groupBy("aircraft", col("event_day").alias("day"))
        .agg(
            count("*").alias("scored_days"),
            count_if(is_alert).alias("alert_days"),
            F.max(when(is_alert, col("days_ahead"))).alias("lead_days"),
        )
    )
    outcome = when(col("alert_days") > 0, "warned").when(
        col("scored_days") > 0, "missed"
    )
    return splittable_join(events, warning_stats, AIRCRAFT_DAY, "left").select(
        "interruption_id",
        *AIRCRAFT_DAY,
        *(
            null_to_zero(name).cast("int").alias(name)
            for name in ("scored_days", "alert_days")
        ),
        "lead_days",
        outcome.otherwise("unobserved").alias("outcome"),
    )


def sessionize_alerts(
    scores: DataFrame,
    events: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    max_gap_days: int = 7,
) -> DataFrame:
    """Group each aircraft's alert days into episodes and count the ``events`` each warned of (0 is a false alarm).

    An episode ends at a NoMaintenance prediction or when consecutive scores are more than ``max_gap_days`` apart.
    """
    aircraft_window = Window.partitionBy("aircraft").orderBy("day")
    is_alert = is_maintenance("predicted_label")
    continues_episode = lag(is_alert).over(aircraft_window) & (
        datediff("day", lag("day").over(aircraft_window)) <= max_gap_days
    )
    episodes = (
        scores.withColumn("opens", when(continues_episode, None).otherwise(col("day")))
        .where(is_alert)
        .withColumn("first_day", F.max("opens").over(aircraft_window))
        .groupBy("aircraft", "first_day")
        .agg(
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("alert_days"),
            F.max("probability").alias("peak_probability"),
        )
    )
    max_offset = datediff("last_day", "first_day") + (horizon_days - 1)
    covered_days = episodes.withColumn("n", explode_offsets(0, max_offset)).withColumn(
        "day", date_add("first_day", "n")
    )
    return (
        covered_days.join(count_daily_events(events), AIRCRAFT_DAY, "left")
        .groupBy(*episodes.columns)
        .agg(null_to_zero(F.sum("events")).alias("events"))
    )


def compute_change_impact(
    features: DataFrame, warning_window: DataFrame, old: Tree, new: Tree
) -> DataFrame:
    """Return the aircraft-days where two trees' predictions differ, flagging whether the new one is correct."""
    predictions = features.groupBy(*AIRCRAFT_DAY).agg(
        to_label(bool_or(old.alarm())).alias("old_label"),
        to_label(bool_or(new.alarm())).alias("new_label"),
    )
    changed = with_label(
        predictions.where(col("old_label") != col("new_label")), warning_window
    )
    with_actuals = changed.withColumnRenamed("label", "actual_label")
    return with_actuals.withColumn("improved", col("new_label") == col("actual_label"))
