"""Jobs that score data with a saved model of any type.

Each job loads the model first, so it fails fast if the model is missing or invalid, and then computes the sensor
means using the ``drop_tail`` setting saved with the model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from wearwatch.domain import (
    AIRCRAFT_DAY,
    BAD_DAY,
    NO_SENSOR,
    NO_UTILIZATION,
    OK,
    UTILIZATION_COLUMNS,
)
from wearwatch.functions.dates import parse_day
from wearwatch.models.registry import load_for_scoring
from wearwatch.operators import matrix, scoring, sensor_files, utilization
from wearwatch.operators.skew import KeyFilter
from wearwatch.sources.outputs import (
    resolve_current_folder,
    mark_unversioned,
    read_metadata,
    write_table,
)
from wearwatch.sources.tables import (
    REQUESTS,
    SENSOR_FILES,
    UTILIZATION,
    FleetSources,
    Source,
    snapshot,
)


def answer_requests(
    spark: SparkSession,
    requests: Source,
    sources: FleetSources,
    model_location: str,
    output: str,
    daily_means: str | None = None,
) -> DataFrame:
    """Write one response per request to ``output``: a predicted label, or a status indicating what is missing.

    Only the files and utilization rows for the requested days are parsed and shuffled. If ``daily_means`` points to
    the means written by the matrix job, no sensor files are read.
    """
    model = load_for_scoring(spark, model_location)
    requests_df = scoring.parse_request_day(
        snapshot(REQUESTS.read(spark, requests), requests)
    )
    key_filter = KeyFilter(requests_df.select(*AIRCRAFT_DAY))
    if daily_means:
        means_path = resolve_current_folder(spark, daily_means)
        model.require_rule(read_metadata(spark, means_path).get("drop_tail", True))
        means_df = key_filter.passed(spark.read.parquet(means_path))
    else:
        means_df = sensor_files.daily_means(
            key_filter.passed(_read_sensor_files(spark, sources)), model.drop_tail
        )
    responses_df = scoring.build_daily_responses(
        key_filter.passed(_read_valid_utilization(spark, sources)), means_df, model
    )
    return write_table(scoring.score_requests(requests_df, responses_df), output)


def score_one(
    spark: SparkSession,
    aircraft: str,
    day_text: str,
    sources: FleetSources,
    model_location: str,
) -> DataFrame:
    """Score one aircraft on one ``ddmmyy`` day and return the result with its reading count and sensor mean.

    The aircraft-day filter is pushed down to both scans, so no other file in a directory tree is opened and no
    other row is parsed.
    """
    model = load_for_scoring(spark, model_location)
    path = col("path")
    matches_file_name = path.contains(f"{day_text}-") & path.endswith(
        f"-{aircraft}.csv"
    )
    files_df = sensor_files.parse_file_names(
        SENSOR_FILES.read(spark, sources.sensor_files).where(matches_file_name)
    )
    usage_df = _read_valid_utilization(spark, sources)
    day = parse_day(lit(day_text))
    matches_key = (col("aircraft") == aircraft) & (col("day") == day)

    means_df = sensor_files.daily_means(files_df.where(matches_key), model.drop_tail)
    features_df = usage_df.where(matches_key).withColumn(
        "sensor", means_df.select(struct("readings", "sensor_avg")).scalar()
    )
    has_sensor_data = count("sensor_avg") > 0
    status = (
        when(day.isNull(), BAD_DAY)
        .when(count("*") == 0, NO_UTILIZATION)
        .when(~has_sensor_data, NO_SENSOR)
    )
    return model.predict(features_df.select(*UTILIZATION_COLUMNS, "sensor.*")).agg(
        lit(aircraft).alias("aircraft"),
        lit(day_text).alias("day_text"),
        status.otherwise(OK).alias("status"),
        *(F.max(name).alias(name) for name in ("readings", "sensor_avg")),
        when(has_sensor_data, scoring.most_severe_label()).alias("predicted_label"),
    )


def score_fleet(
    spark: SparkSession, sources: FleetSources, model_location: str, output: str
) -> DataFrame:
    """Write the score and model ID for every aircraft-day with both utilization and sensor data to ``output``."""
    model = load_for_scoring(spark, model_location)
    means_df = sensor_files.daily_means(
        _read_sensor_files(spark, sources), model.drop_tail
    )
    scores_df = scoring.score_aircraft_days(
        matrix.build_feature_rows(_read_valid_utilization(spark, sources), means_df),
        model,
    )
    return write_table(
        scores_df.withColumn("model_id", lit(model.model_id).cast("bigint")), output
    )


def score_feature_rows(
    spark: SparkSession, sources: FleetSources, model_location: str, output: str
) -> DataFrame:
    """Export every distinct feature row with its score for downstream tools.

    The table is written unversioned, directly to ``output``, which must not already exist.
    """
    model = load_for_scoring(spark, model_location)
    means_df = sensor_files.daily_means(
        _read_sensor_files(spark, sources), model.drop_tail
    )
    features_df = matrix.build_feature_rows(
        matrix.deduplicate_usage(_read_valid_utilization(spark, sources)), means_df
    )
    return write_table(model.predict(features_df), mark_unversioned(output))


def _read_sensor_files(spark: SparkSession, sources: FleetSources) -> DataFrame:
    return sensor_files.parse_file_names(SENSOR_FILES.read(spark, sources.sensor_files))


def _read_valid_utilization(spark: SparkSession, sources: FleetSources) -> DataFrame:
    return utilization.get_valid_rows(UTILIZATION.read(spark, sources.utilization))
