"""Extract unscheduled maintenance events and derive daily labels from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, date_sub, lit, when

from wearwatch.domain import (
    AIRCRAFT_DAY,
    DEFAULT_RULE,
    HORIZON_DAYS,
    UNSCHEDULED_KINDS,
    LabelRule,
)
from wearwatch.functions.dates import explode_offsets
from wearwatch.functions.labels import to_label


def unscheduled(
    log: DataFrame, kinds: tuple[str, ...] = UNSCHEDULED_KINDS
) -> DataFrame:
    """Return unscheduled interruptions of any subsystem, keyed by ``aircraft`` and start ``day``."""
    return _with_aircraft_day(log.where(_matches_exactly("kind", *kinds)))


def filter_monitored_interruptions(
    log: DataFrame, rule: LabelRule = DEFAULT_RULE
) -> DataFrame:
    """Filter the log to the rule's subsystem and kinds. Codes and kinds must match exactly."""
    return log.where(
        _matches_exactly("subsystem", rule.subsystem)
        & _matches_exactly("kind", *rule.kinds)
    )


def get_maintenance_events(log: DataFrame, rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    """Return the rows from `filter_monitored_interruptions`, keyed by ``aircraft`` and start ``day``."""
    return _with_aircraft_day(filter_monitored_interruptions(log, rule)).drop(
        "subsystem"
    )


def get_rejected_events(log: DataFrame, rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    """Return monitored interruptions missing a registration or start time, with the rejection reason."""
    reason = when(col("starttime").isNull(), "missing_starttime").otherwise(
        "missing_registration"
    )
    return (
        filter_monitored_interruptions(log, rule)
        .where(~_has_required_keys())
        .withColumn("reason", reason)
    )


def count_daily_events(events: DataFrame) -> DataFrame:
    """Count ``events`` per aircraft and day."""
    return events.groupBy(*AIRCRAFT_DAY).agg(count("*").alias("events"))


def explode_warning_days(
    events: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Explode each event into one row per day in its warning horizon, shifting ``day`` back by ``days_ahead``."""
    exploded = events.withColumn("days_ahead", explode_offsets(0, horizon_days - 1))
    return exploded.withColumn("day", date_sub("day", "days_ahead"))


def label_window(events: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return one row per aircraft-day that has an event within the horizon, with the count of those ``events``."""
    warning_days = explode_warning_days(count_daily_events(events), horizon_days)
    return warning_days.groupBy(*AIRCRAFT_DAY).agg(F.sum("events").alias("events"))


def with_label(days: DataFrame, warning_days: DataFrame) -> DataFrame:
    """Add ``label`` to rows that are unique per aircraft and day: Maintenance if the key is in ``warning_days``."""
    positive_days = warning_days.select(*AIRCRAFT_DAY, lit(True).alias("label"))
    return days.join(positive_days, AIRCRAFT_DAY, "left").withColumn(
        "label", to_label(col("label"))
    )


def _with_aircraft_day(log: DataFrame) -> DataFrame:
    keyed = log.where(_has_required_keys()).withColumnsRenamed(
        {"aircraftregistration": "aircraft", "starttime": "day"}
    )
    return keyed.withColumn("day", col("day").cast("date"))


def _matches_exactly(column: str, *values: str) -> Column:
    """Match with a pushed-down predicate, then recheck in Spark because a database may ignore case or padding."""
    return col(column).isin(*values) & array_contains(lit(list(values)), col(column))


def _has_required_keys() -> Column:
    return col("aircraftregistration").isNotNull() & col("starttime").isNotNull()
