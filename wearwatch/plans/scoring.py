"""Queries that apply the current model and retrieve the input data for scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from wearwatch.domain import AIRCRAFT_DAY
from wearwatch.jobs.scoring import answer_requests, score_fleet, score_one
from wearwatch.operators import feed, scoring
from wearwatch.operators.skew import KeyFilter
from wearwatch.plans.folder import DataFolder
from wearwatch.sources.scratch import new_scratch_location
from wearwatch.sources.tables import REQUESTS


def answer_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its predicted label or the reason it could not be scored."""
    data = DataFolder(spark, data_dir)
    output = new_scratch_location(spark, "answers")
    return answer_requests(
        spark, REQUESTS.located_in(data_dir), data.sources, data.models, output
    )


def score_single_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run standalone scoring for the most requested aircraft-day, breaking ties by earliest request."""
    data = DataFolder(spark, data_dir)
    grouped_requests = data.read(REQUESTS).dropna().groupBy("aircraft", "day_text")
    request_counts = grouped_requests.agg(
        count("*").alias("requests"), F.min("request_id").alias("earliest")
    )
    most_requested = request_counts.orderBy(desc("requests"), "earliest").first()
    if most_requested is None:
        return score_one(spark, "", "", data.sources, data.models).where(lit(False))
    return score_one(
        spark,
        most_requested.aircraft,
        most_requested.day_text,
        data.sources,
        data.models,
    )


def score_fleet_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every aircraft-day that has both utilization and sensor data."""
    data = DataFolder(spark, data_dir)
    return score_fleet(
        spark, data.sources, data.models, new_scratch_location(spark, "scores")
    ).drop("model_id")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's decision path and the features used in its splits."""
    data = DataFolder(spark, data_dir)
    return scoring.explain(data.usage(), data.daily_means(), data.tree())


def daily_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten aircraft by maintenance probability, to help planners prioritize work."""
    return scoring.rank_aircraft_by_day(DataFolder(spark, data_dir).scores())


def requested_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned feed readings for requested aircraft-days, for an engineer to inspect."""
    data = DataFolder(spark, data_dir)
    requests = data.requests()
    candidates = KeyFilter(requests.select(*AIRCRAFT_DAY)).passed(
        data.booked_readings()
    )
    return feed.kept_readings(
        scoring.filter_requested_rows(feed.build_flight_tracks(candidates), requests),
        "requests",
    )


def requested_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid utilization rows for requested aircraft-days, including restated versions."""
    data = DataFolder(spark, data_dir)
    return scoring.filter_requested_rows(data.usage(), data.requests())


def request_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request's inputs were available at request time, and when they became available."""
    data = DataFolder(spark, data_dir)
    return scoring.check_data_readiness(
        data.requests("requested_at"),
        data.usage("loaded_at"),
        data.flight_means("modified_at"),
    )
