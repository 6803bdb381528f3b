"""DuckDB reference SQL for the data quality queries, run over views named after the input tables."""

from wearwatch.plans.archive_sql import TYPED_MATRIX
from wearwatch.plans.matrix_sql import (
    LOADED_UTILIZATION,
    MAINTENANCE_EVENTS,
    VALID_UTILIZATION,
)
from wearwatch.plans.scoring_sql import EXPLAINED_PREDICTIONS
from wearwatch.plans.sensors_sql import (
    FILE_LINES,
    FLIGHT_SENSOR_MEANS,
    PARSED_FILE_NAMES,
    SENSOR_DAILY_MEAN,
    SENSOR_FILE_AUDIT,
)

_LOGGED_EVENTS = f"""
SELECT e.*, starttime, reported_at FROM ({MAINTENANCE_EVENTS}) e JOIN operation_interruptions USING (interruption_id)
"""

QUARANTINE_SUMMARY = f"""
SELECT source, reason, count(*) AS rejected FROM (
    SELECT 'sensor_files' AS source, status AS reason FROM ({SENSOR_FILE_AUDIT})
    WHERE status IN ('bad_name', 'too_short')
    UNION ALL
    SELECT 'sensor_files',
           CASE WHEN regexp_full_match(line, '[[:space:]]*') THEN 'blank_line'
                WHEN contains(line, 'date;series;value') THEN 'repeated_header'
                WHEN line NOT LIKE '%;%;%' THEN 'too_few_fields' ELSE 'bad_value' END
    FROM ({FILE_LINES}) WHERE day IS NOT NULL AND kept AND value IS NULL
    UNION ALL
    SELECT 'utilization',
           CASE WHEN aircraftid IS NULL THEN 'missing_aircraftid' WHEN timeid IS NULL THEN 'missing_timeid'
                WHEN flighthours IS NULL THEN 'missing_flighthours'
                WHEN flightcycles IS NULL THEN 'missing_flightcycles'
                WHEN delayedminutes IS NULL THEN 'missing_delayedminutes'
                WHEN NOT isfinite(flighthours) THEN 'flighthours_not_finite' END
    FROM aircraft_utilization
    UNION ALL
    SELECT 'events', CASE WHEN starttime IS NULL THEN 'missing_starttime'
                          WHEN aircraftregistration IS NULL THEN 'missing_registration' END
    FROM operation_interruptions WHERE subsystem = '3453' AND kind IN ('Delay', 'Safety', 'AircraftOnGround')
    UNION ALL
    SELECT 'archived_matrix',
           CASE WHEN fh IS NULL THEN 'bad_fh' WHEN fc IS NULL THEN 'bad_fc' WHEN dm IS NULL THEN 'bad_dm'
                WHEN sensor_avg IS NULL THEN 'bad_sensor_avg' ELSE 'bad_label' END
    FROM ({TYPED_MATRIX}) WHERE NOT usable
)
WHERE reason IS NOT NULL GROUP BY ALL
"""

ARRIVAL_LAGS = f"""
WITH lags AS (
    SELECT 'sensor_files' AS source, (modified_at::DATE - day)::INT AS lag_days
    FROM ({PARSED_FILE_NAMES}) WHERE day IS NOT NULL
    UNION ALL SELECT 'utilization', (loaded_at::DATE - day)::INT FROM ({LOADED_UTILIZATION})
    UNION ALL SELECT 'events', (reported_at::DATE - day)::INT FROM ({_LOGGED_EVENTS})
    UNION ALL
    SELECT 'labels', (min(reported_at)::DATE - labelled)::INT
    FROM (SELECT *, day - unnest(range(7))::INT AS labelled FROM ({_LOGGED_EVENTS})) GROUP BY aircraft, labelled
)
SELECT DISTINCT source, lag_days, count(*) OVER (PARTITION BY source, lag_days) AS arrivals,
       cume_dist() OVER (PARTITION BY source ORDER BY lag_days) AS share_arrived
FROM lags
"""

MISSPELT_REGISTRATIONS = rf"""
WITH typed AS (
    SELECT 'utilization' AS source, aircraft FROM ({VALID_UTILIZATION})
    UNION ALL SELECT 'events', aircraft FROM ({MAINTENANCE_EVENTS})
    UNION ALL SELECT 'requests', aircraft FROM score_requests
    UNION ALL SELECT 'feed', aircraft FROM sensor_readings WHERE flight_day IS NOT NULL
)
SELECT source, aircraft, meant, count(*) AS row_count
FROM (SELECT *, left(letters, 2) || '-' || substr(letters, 3) AS meant
      FROM (SELECT *, upper(array_to_string(regexp_extract_all(aircraft, '[\pL\pN]'), '')) AS letters FROM typed))
WHERE meant <> aircraft AND meant IN (SELECT aircraft FROM ({PARSED_FILE_NAMES}))
GROUP BY ALL
"""

DUPLICATE_INCIDENTS = f"""
SELECT aircraft, starttime AS started_at, kind, count(*) AS entries,
       min(interruption_id) AS first_id, max(interruption_id) AS last_id
FROM ({_LOGGED_EVENTS}) GROUP BY ALL HAVING entries > 1
"""

UTILIZATION_RESTATEMENTS = f"""
SELECT aircraft, day, count(DISTINCT (fh, fc, dm)) AS versions, min(fh) AS fh_min, max(fh) AS fh_max,
       min(fc) AS fc_min, max(fc) AS fc_max, min(dm) AS dm_min, max(dm) AS dm_max,
       min(predicted_label) <> max(predicted_label) AS changes_prediction
FROM ({VALID_UTILIZATION}) LEFT JOIN ({EXPLAINED_PREDICTIONS}) USING (aircraft, day, fh, fc, dm)
GROUP BY aircraft, day HAVING versions > 1
"""

SUSPECT_FLIGHT_FILES = f"""
SELECT path, aircraft, day, value_mean, usual_level,
       CASE WHEN value_mean * 2.5 < usual_level THEN 'too_low'
            WHEN value_mean > usual_level * 2.5 THEN 'too_high' END AS fault
FROM ({FLIGHT_SENSOR_MEANS})
JOIN (SELECT aircraft, median(sensor_avg) AS usual_level FROM ({SENSOR_DAILY_MEAN}) GROUP BY ALL) USING (aircraft)
WHERE fault IS NOT NULL
"""
