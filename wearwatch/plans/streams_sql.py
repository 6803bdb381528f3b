"""DuckDB reference SQL that computes the final results of the streaming queries in a single batch."""

from wearwatch.plans.matrix_sql import MAINTENANCE_EVENTS, VALID_UTILIZATION
from wearwatch.plans.scoring_sql import FLEET_DAY_SCORES, REQUEST_ANSWERS
from wearwatch.plans.sensors_sql import READINGS_WITHOUT_TAIL, SENSOR_DAILY_MEAN

FLIGHT_MEANS = f"""
SELECT flight_id, aircraft, day, count(*) AS readings, avg(value) AS value_mean, last_ts
FROM ({READINGS_WITHOUT_TAIL})
JOIN (SELECT flight_id, aircraft, flight_day AS day, max(ts) AS last_ts FROM sensor_readings GROUP BY ALL)
    USING (flight_id, aircraft, day)
GROUP BY ALL
"""

HOURLY_SENSOR_STATS = """
SELECT aircraft, date_trunc('hour', ts) AS hour_start, count(*) FILTER (NOT late) AS readings,
       count(*) FILTER (late) AS late_readings, avg(value) FILTER (NOT late) AS value_mean,
       max(value) FILTER (NOT late) AS value_max
FROM (SELECT DISTINCT flight_id, ts, aircraft, value, received_at > ts + INTERVAL 2 HOUR AS late
      FROM sensor_readings WHERE aircraft IS NOT NULL AND isfinite(value))
GROUP BY ALL
"""

TIMESTAMPED_ANSWERS = f"""
SELECT request_id, requested_at, a.aircraft, day, status, predicted_label
FROM ({REQUEST_ANSWERS}) a JOIN score_requests USING (request_id)
"""

ACTIVE_ALERTS = f"""
SELECT aircraft, day, probability, sensor_avg
FROM ({FLEET_DAY_SCORES}) JOIN ({SENSOR_DAILY_MEAN}) USING (aircraft, day)
WHERE predicted_label = 'Maintenance'
"""

DAY_LABELS = f"""
SELECT u.aircraft, u.day, count(DISTINCT interruption_id) AS events,
       if(events > 0, 'Maintenance', 'NoMaintenance') AS label
FROM ({VALID_UTILIZATION}) u
LEFT JOIN ({MAINTENANCE_EVENTS}) e ON e.aircraft = u.aircraft AND e.day BETWEEN u.day AND u.day + 6
GROUP BY u.aircraft, u.day
"""
