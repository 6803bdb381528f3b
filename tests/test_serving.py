"""Tests that scoring a saved pipeline matches its ``transform`` output and uses its training-time feature rules."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.odd_fleet import make_flight_file, usage, write_tables
from tests.support import assert_rows_equal, fetch_sql_rows
from tests.test_training import assert_near_best
from wearwatch.domain import AIRCRAFT_DAY, CLASSES, FEATURES, MODEL_TYPES
from wearwatch.errors import UnusableModelError
from wearwatch.jobs.incremental import refresh_matrix
from wearwatch.jobs.matrix import MatrixOptions, build_labelled_rows
from wearwatch.jobs.scoring import (
    answer_requests,
    score_feature_rows,
    score_fleet,
    score_one,
)
from wearwatch.models import registry
from wearwatch.models.training import predict
from wearwatch.operators import scoring
from wearwatch.plans.folder import DataFolder
from wearwatch.plans.matrix_sql import DISTINCT_MATRIX
from wearwatch.plans.training import serve_saved_models
from wearwatch.sources.store import Store
from wearwatch.sources.tables import REQUESTS, FleetSources
from wearwatch.streaming import alerts, requests


@pytest.fixture(scope="module")
def served(spark, sample_dir, tmp_path_factory) -> str:
    """Return a folder containing the matrix, saved model and scores for each of the three models."""
    output_dir = str(tmp_path_factory.mktemp("served"))
    assert serve_saved_models(spark, sample_dir, output_dir).columns[:3] == [
        "model",
        *AIRCRAFT_DAY,
    ]
    return output_dir


@pytest.fixture
def sources(sample_dir) -> FleetSources:
    return FleetSources.in_folder(sample_dir)


@pytest.mark.parametrize(
    ("name", "alarm_class"), [("reordered", 0), ("with_tail", 1), ("forest", 1)]
)
def test_plain_spark_loads_all_outputs_and_reproduces_scores(
    spark, served, sources, name, alarm_class
):
    scores_df = spark.read.parquet(f"{served}/{name}/scores")
    model = PipelineModel.load(f"{served}/{name}/model")
    typed_df = scores_df.withColumns(
        {column: col(column).cast(dtype) for column, dtype in MODEL_TYPES.items()}
    )
    transformed_df = model.transform(typed_df.select(*AIRCRAFT_DAY, *FEATURES))
    assert_rows_equal(
        transformed_df.withColumn(
            "probability", vector_to_array(transformed_df.probability)[alarm_class]
        )[typed_df.columns],
        typed_df,
    )

    matrix_df = build_labelled_rows(
        spark, sources, MatrixOptions(drop_tail=name != "with_tail", distinct=True)
    )
    assert_rows_equal(
        scores_df.select(*AIRCRAFT_DAY, *FEATURES), matrix_df.drop("label")
    )
    assert (
        spark.read.csv(f"{served}/{name}/matrix", header=True).count()
        == scores_df.count()
    )
    labelled_pdf = scores_df.join(
        matrix_df.drop("sensor_avg"), [*AIRCRAFT_DAY, *FEATURES[:3]]
    ).toPandas()
    assert_near_best(
        (labelled_pdf.label == labelled_pdf.predicted_label).mean(),
        labelled_pdf,
        slack=0.01,
        noise=1,
    )
    if name != "forest":
        positive_rates = (
            (labelled_pdf.label == "Maintenance")
            .groupby(labelled_pdf.probability)
            .mean()
        )
        assert len(positive_rates) <= 32 and np.allclose(
            positive_rates.index, positive_rates
        )


def test_load_tree_maps_reordered_features_to_canonical_order(
    spark, served, sample_dir
):
    scores_df = spark.read.parquet(f"{served}/reordered/scores")
    assert PipelineModel.load(f"{served}/reordered/model").stages[0].getInputCols() == [
        "sensor_avg",
        "dm",
        "fc",
        "fh",
    ]
    assert_rows_equal(
        registry.load_tree(spark, f"{served}/reordered/model").predict(scores_df),
        scores_df,
    )
    assert_rows_equal(
        scores_df[scores_df.columns[:6]],
        fetch_sql_rows(
            sample_dir, f"SELECT * EXCLUDE (label) FROM ({DISTINCT_MATRIX})"
        ),
    )
    with pytest.raises(UnusableModelError, match="single decision tree"):
        registry.load_tree(spark, f"{served}/forest/model")


@pytest.mark.parametrize("name", ["with_tail", "forest"])
def test_all_scoring_paths_match_saved_model_scores(
    spark, served, sample_dir, sources, out, name
):
    model_path = f"{served}/{name}/model"
    requests_path = REQUESTS.located_in(sample_dir)
    scores_by_day = spark.read.parquet(f"{served}/{name}/scores").groupBy(
        *AIRCRAFT_DAY, "sensor_avg"
    )
    daily_scores_df = scores_by_day.agg(
        F.max("probability").alias("probability"),
        F.min("predicted_label").alias("predicted_label"),
    )
    assert_rows_equal(
        score_fleet(spark, sources, model_path, f"{out}/days").drop("model_id"),
        daily_scores_df.drop("sensor_avg"),
    )

    expected_row = daily_scores_df.first()
    single_score_df = score_one(
        spark, expected_row.aircraft, f"{expected_row.day:%d%m%y}", sources, model_path
    )
    assert_rows_equal(
        single_score_df.select("sensor_avg", "predicted_label"),
        [(expected_row.sensor_avg, expected_row.predicted_label)],
    )

    columns = ["request_id", "predicted_label"]
    answer_store = Store(spark, f"{out}/answers")
    expected = (
        DataFolder(spark, sample_dir)
        .requests()
        .join(daily_scores_df, AIRCRAFT_DAY, "left")[columns]
        .collect()
    )
    requests.start_request_scoring(
        answer_store, requests_path, sources, model_path
    ).awaitTermination()
    assert_rows_equal(requests.answers(answer_store)[columns], expected)
    assert_rows_equal(
        answer_requests(spark, requests_path, sources, model_path, f"{out}/batch")[
            columns
        ],
        expected,
    )

    alert_store = Store(spark, f"{out}/alerts")
    alerts.start_alerts(alert_store, sources, model_path).awaitTermination()
    assert_rows_equal(
        alerts.standing_alerts(alert_store),
        daily_scores_df.where("predicted_label = 'Maintenance'")[alerts.ALERTS.columns],
    )


def test_refresh_matrix_rejects_model_trained_with_different_sensor_rule(
    spark, served, odd_sources, out
):
    with pytest.raises(UnusableModelError, match="trained with final readings"):
        refresh_matrix(
            Store(spark, out), odd_sources, model_location=f"{served}/with_tail/model"
        )


def test_scores_tree_exceeding_max_nodes(spark, served, sources, out, monkeypatch):
    monkeypatch.setattr(registry, "MAX_NODES", 1)
    scores_df = score_feature_rows(spark, sources, f"{served}/reordered/model", out)
    assert_rows_equal(scores_df, spark.read.parquet(f"{served}/reordered/scores"))


def test_external_pipeline_is_scored_or_rejected_for_unknown_features(
    spark, odd_dir, odd_sources, out
):
    training_df = DataFolder(spark, odd_dir).training_rows()

    def fit_pipeline(*feature_columns: str) -> PipelineModel:
        stages = [
            StringIndexer(
                inputCol="label", outputCol="target", stringOrderType="alphabetAsc"
            ),
            VectorAssembler(inputCols=list(feature_columns), outputCol="vector"),
            LogisticRegression(
                featuresCol="vector",
                labelCol="target",
                probabilityCol="chances",
                maxIter=5,
            ),
        ]
        return Pipeline(stages=stages).fit(
            training_df.withColumn("SensorAVG", col("sensor_avg"))
        )

    fit_pipeline("SensorAVG", "fh").save(f"{out}/known")
    predictions_df = predict(
        registry.load_model(spark, f"{out}/known"),
        training_df.withColumnRenamed("label", "truth"),
    )
    assert (
        predictions_df.where("predicted_label = truth").count()
        > 0.9 * training_df.count()
    )
    assert predictions_df.where(
        (col("probability") > 0.5) != (col("predicted_label") == CLASSES[1])
    ).isEmpty()

    unsupported_model = fit_pipeline("fh", "row_id")
    unsupported_model.save(f"{out}/unknown")
    with pytest.raises(UnusableModelError, match="unknown features row_id"):
        score_fleet(spark, odd_sources, f"{out}/unknown", f"{out}/scores")
    with pytest.raises(UnusableModelError, match="unknown features row_id"):
        registry.save_model(spark, unsupported_model, f"{out}/published")


def test_as_of_scoring_uses_only_data_available_at_request_time(spark, tmp_path):
    day = date(2024, 1, 1)
    timestamps = [datetime(2024, 1, 2, hour) for hour in range(5)]
    data_dir = write_tables(
        tmp_path,
        aircraft_utilization=[
            usage("QA-AAA", day, loaded=timestamps[1]),
            usage("QA-AAA", day, delay="90", loaded=timestamps[4]),
        ],
        sensor_files=[
            make_flight_file("QA-AAA", day, 60, 0, landed=timestamps[2]),
            make_flight_file("QA-AAA", day, 1, 0, number=2, landed=timestamps[3]),
        ],
        score_requests=[
            (request_id, "QA-AAA", "010124", requested_at)
            for request_id, requested_at in enumerate(timestamps)
        ],
    )
    data = DataFolder(spark, data_dir)
    inputs = (
        data.requests("requested_at"),
        data.usage("loaded_at"),
        data.flight_means("modified_at"),
        data.tree(),
    )
    assert_rows_equal(
        scoring.score_requests_as_of(*inputs).select(
            "request_id", "status", "predicted_label"
        ),
        [
            (0, "no_utilization", None),
            (1, "no_sensor", None),
            (2, "ok", "Maintenance"),
            (3, "ok", "NoMaintenance"),
            (4, "ok", "Maintenance"),
        ],
    )
