"""Tests that every query with an exact result matches an independent SQL reference implementation."""

from datetime import date

import pytest

from tests.odd_fleet import TABLES, make_flight_file, write_tables
from tests.support import assert_matches_sql
from wearwatch.plans import (
    archive,
    archive_sql,
    evaluation,
    evaluation_sql,
    incremental,
    incremental_sql,
    matrix,
    matrix_sql,
    monitoring,
    monitoring_sql,
    quality,
    quality_sql,
    reliability,
    reliability_sql,
    scoring,
    scoring_sql,
    sensors,
    sensors_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    sensors.sensor_file_catalog: sensors_sql.SENSOR_FILE_CATALOG,
    sensors.sensor_file_audit: sensors_sql.SENSOR_FILE_AUDIT,
    sensors.flight_sensor_means: sensors_sql.FLIGHT_SENSOR_MEANS,
    sensors.sensor_daily_mean: sensors_sql.SENSOR_DAILY_MEAN,
    sensors.sensor_mean_variants: sensors_sql.SENSOR_MEAN_VARIANTS,
    sensors.readings_without_tail: sensors_sql.READINGS_WITHOUT_TAIL,
    sensors.merge_sensor_sources: sensors_sql.MERGE_SENSOR_SOURCES,
    sensors.reading_cadence_audit: sensors_sql.READING_CADENCE_AUDIT,
    sensors.sensor_weekly_trend: sensors_sql.SENSOR_WEEKLY_TREND,
    matrix.load_utilization: matrix_sql.VALID_UTILIZATION,
    matrix.load_maintenance_events: matrix_sql.MAINTENANCE_EVENTS,
    matrix.maintenance_label_window: matrix_sql.MAINTENANCE_LABEL_WINDOW,
    matrix.feature_rows: matrix_sql.FEATURE_ROWS,
    matrix.build_labelled_matrix: matrix_sql.LABELLED_MATRIX,
    matrix.labelled_matrix_dedup: matrix_sql.DISTINCT_MATRIX,
    matrix.hash_split: matrix_sql.HASH_SPLIT,
    matrix.source_coverage: matrix_sql.SOURCE_COVERAGE,
    matrix.split_leakage: matrix_sql.SPLIT_LEAKAGE,
    quality.quarantine_summary: quality_sql.QUARANTINE_SUMMARY,
    quality.arrival_lags: quality_sql.ARRIVAL_LAGS,
    quality.misspelt_registrations: quality_sql.MISSPELT_REGISTRATIONS,
    quality.duplicate_incidents: quality_sql.DUPLICATE_INCIDENTS,
    quality.utilization_restatements: quality_sql.UTILIZATION_RESTATEMENTS,
    quality.suspect_flight_files: quality_sql.SUSPECT_FLIGHT_FILES,
    archive.typed_matrix: archive_sql.TYPED_MATRIX,
    archive.matrix_csv_roundtrip: archive_sql.EXPORTED_MATRIX,
    archive.assembled_features: archive_sql.ASSEMBLED_FEATURES,
    archive.label_index: archive_sql.LABEL_INDEX,
    archive.feature_profile_by_label: archive_sql.FEATURE_PROFILE_BY_LABEL,
    archive.feature_drift: archive_sql.FEATURE_DRIFT,
    archive.best_gini_splits: archive_sql.BEST_GINI_SPLITS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.cheapest_alarm_threshold: evaluation_sql.CHEAPEST_ALARM_THRESHOLD,
    evaluation.score_calibration: evaluation_sql.SCORE_CALIBRATION,
    scoring.answer_score_requests: scoring_sql.REQUEST_ANSWERS,
    scoring.score_single_request: scoring_sql.MOST_REQUESTED_DAY_ANSWER,
    scoring.score_fleet_days: scoring_sql.FLEET_DAY_SCORES,
    scoring.explain_predictions: scoring_sql.EXPLAINED_PREDICTIONS,
    scoring.daily_risk_ranking: scoring_sql.DAILY_RISK_RANKING,
    scoring.requested_readings: scoring_sql.REQUESTED_READINGS,
    scoring.requested_utilization: scoring_sql.REQUESTED_UTILIZATION,
    scoring.request_readiness: scoring_sql.REQUEST_READINESS,
    monitoring.compare_saved_models: monitoring_sql.SAVED_MODEL_COMPARISON,
    monitoring.tree_leaf_rules: monitoring_sql.TREE_LEAF_RULES,
    monitoring.leaf_outcome_check: monitoring_sql.LEAF_OUTCOMES,
    monitoring.monitor_model_accuracy: monitoring_sql.MODEL_ACCURACY_BY_SCOPE,
    monitoring.event_warning_lead_time: monitoring_sql.EVENT_WARNING_LEAD_TIME,
    monitoring.alert_episodes: monitoring_sql.ALERT_EPISODES,
    monitoring.model_change_impact: monitoring_sql.MODEL_CHANGE_IMPACT,
    reliability.days_to_next_event: reliability_sql.DAYS_TO_NEXT_EVENT,
    reliability.usage_between_events: reliability_sql.USAGE_BETWEEN_EVENTS,
    reliability.interruption_rates: reliability_sql.INTERRUPTION_RATES,
    reliability.fault_free_survival: reliability_sql.FAULT_FREE_SURVIVAL,
    reliability.sensor_around_events: reliability_sql.SENSOR_AROUND_EVENTS,
    reliability.label_horizon_sweep: reliability_sql.LABEL_HORIZON_SWEEP,
    reliability.label_balance_by_subsystem: reliability_sql.LABEL_BALANCE_BY_SUBSYSTEM,
    reliability.per_aircraft_alarm_levels: reliability_sql.PER_AIRCRAFT_ALARM_LEVELS,
    incremental.upsert_sensor_daily_mean: incremental_sql.UPSERTED_DAILY_MEANS,
    incremental.upsert_latest_utilization: incremental_sql.LATEST_UTILIZATION,
    incremental.refresh_matrix_incrementally: incremental_sql.REFRESHED_MATRIX,
    incremental.withdraw_suspect_files: incremental_sql.DAYS_WITHOUT_SUSPECT_FILES,
    incremental.backfill_matrix_by_month: incremental_sql.MATRIX_BY_MONTH,
    streams.stream_sensor_daily_mean: sensors_sql.SENSOR_DAILY_MEAN,
    streams.stream_flight_means: streams_sql.FLIGHT_MEANS,
    streams.stream_hourly_sensor_stats: streams_sql.HOURLY_SENSOR_STATS,
    streams.stream_score_requests: streams_sql.TIMESTAMPED_ANSWERS,
    streams.stream_fleet_alerts: streams_sql.ACTIVE_ALERTS,
    streams.stream_label_days: streams_sql.DAY_LABELS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize(
    "query",
    [reliability.label_balance_by_subsystem, reliability.per_aircraft_alarm_levels],
)
def test_outlier_reading_does_not_affect_other_days(spark, tmp_path, query):
    outlier_file = make_flight_file("QA-AAA", date(2024, 2, 27), 1e300, 0, folder="far")
    input_dir = write_tables(
        tmp_path, sensor_files=[*TABLES["sensor_files"], outlier_file]
    )
    assert_matches_sql(query(spark, input_dir), input_dir, REFERENCE_SQL[query])
