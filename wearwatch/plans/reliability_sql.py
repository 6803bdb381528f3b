"""DuckDB reference SQL for the reliability queries, run over views named after the input tables."""

from wearwatch.plans.incremental_sql import LATEST_UTILIZATION
from wearwatch.plans.matrix_sql import (
    DISTINCT_MATRIX,
    FEATURE_ROWS,
    MAINTENANCE_EVENTS,
    UNSCHEDULED_INTERRUPTIONS,
    VALID_UTILIZATION,
)
from wearwatch.plans.sensors_sql import SENSOR_DAILY_MEAN, round_to_float32

DAYS_TO_NEXT_EVENT = f"""
SELECT u.aircraft, u.day, (min(e.day) FILTER (e.day >= u.day) - u.day)::INT AS days_to_next,
       first(kind ORDER BY e.day, interruption_id) FILTER (e.day >= u.day) AS next_kind,
       (u.day - max(e.day) FILTER (e.day < u.day))::INT AS days_since_last
FROM ({VALID_UTILIZATION}) u LEFT JOIN ({MAINTENANCE_EVENTS}) e ON e.aircraft = u.aircraft
GROUP BY u.aircraft, u.day
"""

USAGE_BETWEEN_EVENTS = f"""
WITH spells AS (
    SELECT aircraft, day AS from_day, lead(day) OVER (PARTITION BY aircraft ORDER BY day) AS to_day
    FROM (SELECT DISTINCT aircraft, day FROM ({MAINTENANCE_EVENTS})) QUALIFY to_day IS NOT NULL
)
SELECT s.aircraft, from_day, to_day, count(u.day) AS logged_days, coalesce(sum(fh), 0) AS flight_hours,
       coalesce(sum(fc), 0)::BIGINT AS flight_cycles, coalesce(sum(dm), 0)::BIGINT AS delayed_minutes
FROM spells s
LEFT JOIN ({LATEST_UTILIZATION}) u ON u.aircraft = s.aircraft AND u.day > from_day AND u.day <= to_day
GROUP BY ALL
"""

INTERRUPTION_RATES = f"""
SELECT subsystem, month, interruptions, grounded, aircraft_affected, coalesce(hours, 0) AS fleet_hours,
       1000 * interruptions / nullif(hours, 0) AS per_1000_hours
FROM (SELECT subsystem, date_trunc('month', day)::DATE AS month, count(*) AS interruptions,
             count(*) FILTER (kind = 'AircraftOnGround') AS grounded,
             count(DISTINCT aircraft) AS aircraft_affected
      FROM ({UNSCHEDULED_INTERRUPTIONS}) GROUP BY ALL)
LEFT JOIN (SELECT date_trunc('month', day)::DATE AS month, sum(fh) AS hours
           FROM ({LATEST_UTILIZATION}) GROUP BY ALL) USING (month)
"""

SENSOR_AROUND_EVENTS = f"""
SELECT kind, (s.day - e.day)::INT AS offset_days, count(*) AS pairs, avg(sensor_avg) AS mean_value,
       stddev_samp(sensor_avg) AS stddev_value
FROM ({MAINTENANCE_EVENTS}) e
JOIN ({SENSOR_DAILY_MEAN}) s ON s.aircraft = e.aircraft AND s.day BETWEEN e.day - 14 AND e.day + 7
GROUP BY ALL
"""

LABEL_HORIZON_SWEEP = f"""
WITH matched AS (
    SELECT h, f.aircraft, f.day, e.interruption_id
    FROM (SELECT *, unnest([1, 3, 7, 14, 28]) AS h FROM ({FEATURE_ROWS})) f
    LEFT JOIN ({MAINTENANCE_EVENTS}) e ON e.aircraft = f.aircraft AND e.day BETWEEN f.day AND f.day + (h - 1)
)
SELECT h AS horizon_days, count(DISTINCT (aircraft, day)) FILTER (day IS NOT NULL) AS aircraft_days,
       count(DISTINCT (aircraft, day)) FILTER (interruption_id IS NOT NULL) AS maintenance_days,
       count(DISTINCT interruption_id) AS events_seen, count(day) AS matrix_rows
FROM (SELECT unnest([1, 3, 7, 14, 28]) AS h) LEFT JOIN matched USING (h) GROUP BY h
"""

LABEL_BALANCE_BY_SUBSYSTEM = f"""
WITH faults AS ({UNSCHEDULED_INTERRUPTIONS}),
days AS (
    SELECT *, unnest((SELECT list(DISTINCT subsystem) FROM faults)) AS subsystem
    FROM (SELECT DISTINCT aircraft, day, sensor_avg FROM ({FEATURE_ROWS}))
),
labelled AS (
    SELECT *, EXISTS (SELECT 1 FROM faults f WHERE f.subsystem = d.subsystem AND f.aircraft = d.aircraft
                                               AND f.day BETWEEN d.day AND d.day + 6) AS due
    FROM days d
)
SELECT subsystem, events, count(*) FILTER (due) AS maintenance_days, count(*) FILTER (NOT due) AS other_days,
       avg(sensor_avg) FILTER (due) AS maintenance_mean, avg(sensor_avg) FILTER (NOT due) AS other_mean
FROM (SELECT subsystem, count(*) AS events FROM faults GROUP BY ALL) LEFT JOIN labelled USING (subsystem)
GROUP BY subsystem, events
"""

PER_AIRCRAFT_ALARM_LEVELS = f"""
WITH days AS (
    SELECT DISTINCT aircraft, day, {round_to_float32("sensor_avg")}::FLOAT AS level, label = 'Maintenance' AS due
    FROM ({DISTINCT_MATRIX})
)
SELECT aircraft, count(*) AS days, count(*) FILTER (due) AS maintenance_days, alarm_level,
       count(*) FILTER (due = (level > alarm_level)) AS correct, count(*) FILTER (level > alarm_level) AS alarms
FROM days JOIN (SELECT DISTINCT aircraft, level AS alarm_level FROM days) USING (aircraft)
GROUP BY aircraft, alarm_level
QUALIFY row_number() OVER (PARTITION BY aircraft ORDER BY correct DESC, alarm_level DESC) = 1
"""

FAULT_FREE_SURVIVAL = f"""
WITH faults AS (SELECT DISTINCT subsystem, aircraft, day FROM ({UNSCHEDULED_INTERRUPTIONS})),
spells AS (
    SELECT f.subsystem, later.day IS NOT NULL AS recurred, (coalesce(later.day, last_day) - f.day)::INT AS days
    FROM faults f
    ASOF LEFT JOIN faults later ON f.subsystem = later.subsystem AND f.aircraft = later.aircraft AND f.day < later.day
    LEFT JOIN (SELECT aircraft, max(day) AS last_day FROM ({VALID_UTILIZATION}) GROUP BY ALL) u
        ON u.aircraft = f.aircraft
),
steps AS (
    SELECT t.subsystem, t.days, count(*) FILTER (s.days = t.days AND recurred) AS recurrences,
           count(*) FILTER (s.days = t.days AND NOT recurred) AS censored, count(*) AS at_risk
    FROM (SELECT DISTINCT subsystem, days FROM spells WHERE days > 0) t
    JOIN spells s ON s.subsystem = t.subsystem AND s.days >= t.days
    GROUP BY t.subsystem, t.days
)
SELECT *, product(1 - recurrences / at_risk) OVER (PARTITION BY subsystem ORDER BY days) AS survival FROM steps
"""
