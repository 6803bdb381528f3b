"""DuckDB reference SQL for the incremental queries, as a full recompute over the input tables."""

from wearwatch.plans.matrix_sql import (
    DISTINCT_MATRIX,
    LABELLED_MATRIX,
    LOADED_UTILIZATION,
)
from wearwatch.plans.quality_sql import SUSPECT_FLIGHT_FILES
from wearwatch.plans.scoring_sql import FLEET_DAY_SCORES
from wearwatch.plans.sensors_sql import VALID_FILE_VALUES, SENSOR_DAILY_MEAN

_CUTOFF = "TIMESTAMP '2024-03-01'"

UPSERTED_DAILY_MEANS = f"""
SELECT aircraft, day, count(*) AS readings, avg(value) AS sensor_avg,
       CASE WHEN max(modified_at) < {_CUTOFF} THEN 'unchanged'
            WHEN min(modified_at) >= {_CUTOFF} THEN 'inserted' ELSE 'updated' END AS outcome
FROM ({VALID_FILE_VALUES}) JOIN sensor_files USING (path) GROUP BY ALL
"""

LATEST_UTILIZATION = f"""
SELECT * FROM ({LOADED_UTILIZATION})
QUALIFY row_number() OVER (PARTITION BY aircraft, day ORDER BY loaded_at DESC, fh DESC, fc DESC, dm DESC) = 1
"""

REFRESHED_MATRIX = f"""
SELECT m.*, earlier.sensor_avg AS old_sensor_avg, earlier.label AS old_label
FROM ({DISTINCT_MATRIX}) m
LEFT JOIN (
    WITH sensor_files AS (SELECT * FROM main.sensor_files WHERE modified_at < {_CUTOFF}),
    aircraft_utilization AS (SELECT * FROM main.aircraft_utilization WHERE loaded_at < {_CUTOFF}),
    operation_interruptions AS (SELECT * FROM main.operation_interruptions WHERE reported_at < {_CUTOFF})
    {DISTINCT_MATRIX}
) earlier USING (aircraft, day, fh, fc, dm)
"""

_DAY_STATE = f"""
SELECT aircraft, day, readings, sensor_avg, matrix_rows, predicted_label
FROM ({FLEET_DAY_SCORES}) JOIN ({SENSOR_DAILY_MEAN}) USING (aircraft, day)
JOIN (SELECT aircraft, day, count(*) AS matrix_rows FROM ({DISTINCT_MATRIX}) GROUP BY ALL) USING (aircraft, day)
"""

DAYS_WITHOUT_SUSPECT_FILES = f"""
WITH suspects AS MATERIALIZED ({SUSPECT_FLIGHT_FILES})
SELECT aircraft, day, coalesce(files, 0) AS withdrawn_files,
       earlier.sensor_avg AS old_sensor_avg, earlier.predicted_label AS old_predicted_label,
       coalesce(later.readings, 0) AS readings, later.sensor_avg,
       coalesce(later.matrix_rows, 0) AS matrix_rows, later.predicted_label,
       CASE WHEN later.readings IS NULL THEN 'removed' WHEN files > 0 THEN 'corrected' ELSE 'unchanged' END AS outcome
FROM ({_DAY_STATE}) earlier
LEFT JOIN (SELECT aircraft, day, count(*) AS files FROM suspects GROUP BY ALL) USING (aircraft, day)
LEFT JOIN (
    WITH sensor_files AS (SELECT * FROM main.sensor_files ANTI JOIN suspects USING (path))
    {_DAY_STATE}
) later USING (aircraft, day)
"""

MATRIX_BY_MONTH = f"""
SELECT date_trunc('month', day)::DATE AS month, count(*) AS matrix_rows,
       count(*) FILTER (label = 'Maintenance') AS maintenance_rows,
       count(DISTINCT (aircraft, day)) AS aircraft_days, avg(sensor_avg) AS mean_sensor_avg
FROM ({LABELLED_MATRIX}) GROUP BY ALL
"""
