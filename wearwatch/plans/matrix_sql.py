"""DuckDB reference SQL for the matrix queries, over views named after the input tables."""

from wearwatch.plans.sensors_sql import SENSOR_DAILY_MEAN

LOADED_UTILIZATION = """
SELECT aircraftid AS aircraft, timeid AS day, flighthours AS fh, flightcycles AS fc,
       trunc(delayedminutes)::INT AS dm, loaded_at
FROM aircraft_utilization
WHERE aircraftid IS NOT NULL AND timeid IS NOT NULL AND isfinite(flighthours)
  AND flightcycles IS NOT NULL AND delayedminutes IS NOT NULL
"""

VALID_UTILIZATION = f"SELECT * EXCLUDE (loaded_at) FROM ({LOADED_UTILIZATION})"

UNSCHEDULED_INTERRUPTIONS = """
SELECT interruption_id, aircraftregistration AS aircraft, starttime::DATE AS day, kind, subsystem
FROM operation_interruptions
WHERE kind IN ('Delay', 'Safety', 'AircraftOnGround')
  AND aircraftregistration IS NOT NULL AND starttime IS NOT NULL AND subsystem IS NOT NULL
"""

MAINTENANCE_EVENTS = f"SELECT * EXCLUDE (subsystem) FROM ({UNSCHEDULED_INTERRUPTIONS}) WHERE subsystem = '3453'"

MAINTENANCE_LABEL_WINDOW = f"""
SELECT aircraft, event_day - back::INT AS day, count(*) AS events
FROM (SELECT aircraft, day AS event_day, unnest(range(7)) AS back FROM ({MAINTENANCE_EVENTS}))
GROUP BY ALL
"""

FEATURE_ROWS = f"""
SELECT aircraft, day, fh, fc, dm, sensor_avg
FROM ({VALID_UTILIZATION}) JOIN ({SENSOR_DAILY_MEAN}) USING (aircraft, day)
"""

LABELLED_MATRIX = f"""
SELECT f.*, if(e.day IS NULL, 'NoMaintenance', 'Maintenance') AS label
FROM ({FEATURE_ROWS}) f
LEFT JOIN ({MAINTENANCE_EVENTS}) e ON e.aircraft = f.aircraft AND e.day BETWEEN f.day AND f.day + 6
"""

DISTINCT_MATRIX = f"SELECT DISTINCT * FROM ({LABELLED_MATRIX})"

HASH_SPLIT = f"""
SELECT aircraft, day, count(*) AS row_count,
       (('0x' || md5(aircraft || '|' || strftime(day, '%Y-%m-%d'))[1:8])::BIGINT % 10)::INT AS bucket,
       if(bucket <= 6, 'train', 'test') AS part
FROM ({FEATURE_ROWS}) GROUP BY aircraft, day
"""

SPLIT_LEAKAGE = f"""
SELECT label, count(*) AS matrix_rows, count(DISTINCT (aircraft, day, fh, fc, dm)) AS distinct_rows,
       avg(1 - pow(0.3, copies - 1)) AS leaked_share
FROM (SELECT *, count(*) OVER (PARTITION BY aircraft, day, fh, fc, dm) AS copies FROM ({LABELLED_MATRIX}))
GROUP BY label
"""

SOURCE_COVERAGE = f"""
WITH days AS (
    SELECT aircraft, day, bool_or(fc IS NOT NULL) AS logged, bool_or(fc IS NULL) AS recorded,
           bool_or(fc > 0) AS flew
    FROM (SELECT aircraft, day, fc FROM ({VALID_UTILIZATION})
          UNION ALL SELECT aircraft, day, NULL FROM ({SENSOR_DAILY_MEAN}))
    GROUP BY ALL
)
SELECT aircraft, date_trunc('month', day)::DATE AS month,
       (count(*) FILTER (logged AND recorded))::INT AS both_days,
       (count(*) FILTER (NOT logged))::INT AS sensor_only_days,
       (count(*) FILTER (NOT recorded AND flew))::INT AS unrecorded_days,
       (count(*) FILTER (NOT recorded AND NOT flew))::INT AS idle_days,
       (count(*) FILTER (logged <> recorded AND events > 0))::INT AS lost_maintenance_days
FROM days LEFT JOIN ({MAINTENANCE_LABEL_WINDOW}) USING (aircraft, day)
GROUP BY ALL
"""
