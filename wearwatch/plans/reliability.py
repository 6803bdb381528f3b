"""Queries on maintenance event rates, leading indicators and labelling strategies."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.operators import reliability, utilization
from wearwatch.operators.events import with_label
from wearwatch.plans.folder import DataFolder


def days_to_next_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days until the next event and since the previous one per aircraft-day, with no fixed window."""
    data = DataFolder(spark, data_dir)
    return reliability.compute_days_to_events(
        data.usage(), data.events("interruption_id")
    )


def usage_between_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each aircraft's flight hours, cycles and delay minutes between consecutive events."""
    data = DataFolder(spark, data_dir)
    return reliability.compute_usage_between_events(
        utilization.latest(data.usage("loaded_at")), data.events()
    )


def interruption_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unscheduled interruptions per 1,000 flight hours, by subsystem and month."""
    data = DataFolder(spark, data_dir)
    return reliability.compute_interruption_rates(
        data.unscheduled(), utilization.latest(data.usage("loaded_at"))
    )


def fault_free_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subsystem's survival curve: the probability that a fault has not recurred after N days."""
    data = DataFolder(spark, data_dir)
    return reliability.estimate_fault_free_survival(data.unscheduled(), data.usage())


def sensor_around_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile sensor levels from two weeks before to one week after events, to size the warning window."""
    data = DataFolder(spark, data_dir)
    return reliability.profile_sensor_around_events(data.daily_means(), data.events())


def label_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class balance, row duplication and event coverage across warning window lengths."""
    data = DataFolder(spark, data_dir)
    return reliability.sweep_horizons(data.feature_days(), data.events())


def label_balance_by_subsystem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the one-week label by subsystem, to find subsystems whose faults the sensor predicts."""
    data = DataFolder(spark, data_dir)
    return reliability.compute_balance_by_subsystem(
        data.feature_days(), data.unscheduled()
    )


def per_aircraft_alarm_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an alarm threshold for each aircraft, since sensor baselines differ."""
    data = DataFolder(spark, data_dir)
    return reliability.find_alarm_thresholds(
        with_label(data.feature_days(), data.label_window())
    )
