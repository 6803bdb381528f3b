"""DuckDB reference SQL for the archived matrix queries, over views named after the input tables."""

from wearwatch.plans.matrix_sql import FEATURE_ROWS
from wearwatch.plans.sensors_sql import (
    parse_finite_decimal,
    round_to_float32,
    trim_whitespace,
)


def _parse_int_sql(expr: str) -> str:
    is_numeric = (
        rf"regexp_full_match({trim_whitespace(expr)}, '[+-]?[0-9]+(\.[0-9]*)?')"
    )
    return f"CASE WHEN {is_numeric} THEN TRY_CAST(split_part({trim_whitespace(expr)}, '.', 1) AS INT) END"


_UNPIVOT_FEATURES = f"""
unnest(['fh', 'fc', 'dm', 'sensor_avg']) AS feature,
unnest([{round_to_float32("fh")}, fc::DOUBLE, dm::DOUBLE, {round_to_float32("sensor_avg")}]) AS value
"""

TYPED_MATRIX = f"""
SELECT *, fh IS NOT NULL AND fc IS NOT NULL AND dm IS NOT NULL AND sensor_avg IS NOT NULL
          AND coalesce(label IN ('Maintenance', 'NoMaintenance'), false) AS usable
FROM (SELECT row_id, {parse_finite_decimal("m.fh", "FLOAT")} AS fh, {_parse_int_sql("m.fc")} AS fc, {_parse_int_sql("m.dm")} AS dm,
             {parse_finite_decimal("m.sensoravg", "FLOAT")} AS sensor_avg, label
      FROM archived_matrix m)
"""

USABLE_ROWS = f"SELECT * EXCLUDE (usable) FROM ({TYPED_MATRIX}) WHERE usable"

EXPORTED_MATRIX = f"SELECT * EXCLUDE (row_id) FROM ({USABLE_ROWS})"

ASSEMBLED_FEATURES = f"""
SELECT row_id, [fh::DOUBLE, fc::DOUBLE, dm::DOUBLE, sensor_avg::DOUBLE] AS features,
       (label = 'Maintenance')::DOUBLE AS indexed_label
FROM ({USABLE_ROWS})
"""

LABEL_INDEX = """
SELECT *, ['NoMaintenance', 'Maintenance'][label_index + 1] AS read_back_as,
       read_back_as IS NOT DISTINCT FROM label AS consistent
FROM (SELECT label, (row_number() OVER (ORDER BY label DESC) - 1)::INT AS label_index, count(*) AS row_count
      FROM archived_matrix WHERE label IS NOT NULL GROUP BY label)
"""

FEATURE_VALUES = f"SELECT label, {_UNPIVOT_FEATURES} FROM ({USABLE_ROWS})"

FEATURE_PROFILE_BY_LABEL = f"""
SELECT label, feature, count(*) AS row_count, count(*) / (SELECT count(*) FROM ({USABLE_ROWS})) AS label_share,
       avg(value) AS mean_value, stddev_samp(value) AS stddev_value, min(value) AS min_value,
       list(value ORDER BY value)[(count(*) + 1) // 2] AS median_value, max(value) AS max_value
FROM ({FEATURE_VALUES}) GROUP BY label, feature
"""

FEATURE_DRIFT = f"""
WITH scored AS (SELECT date_trunc('month', day)::DATE AS month, {_UNPIVOT_FEATURES} FROM ({FEATURE_ROWS})),
pooled AS (
    SELECT month, feature, value, true AS own FROM scored
    UNION ALL
    SELECT month, feature, value, false
    FROM ({FEATURE_VALUES}) JOIN (SELECT DISTINCT month, feature FROM scored) USING (feature)
),
gaps AS (
    SELECT *, abs(count(*) FILTER (own) OVER upto / count(*) FILTER (own) OVER whole
                  - count(*) FILTER (NOT own) OVER upto / nullif(count(*) FILTER (NOT own) OVER whole, 0)) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY month, feature), upto AS (PARTITION BY month, feature ORDER BY value)
)
SELECT month, feature, count(*) FILTER (own) AS month_rows, avg(value) FILTER (own) AS month_mean,
       avg(value) FILTER (NOT own) AS baseline_mean, max(gap) AS distance
FROM gaps GROUP BY ALL
"""

BEST_GINI_SPLITS = f"""
WITH sides AS (
    SELECT DISTINCT feature, value, count(*) OVER upto AS l, count(*) OVER whole - count(*) OVER upto AS r,
           count(*) FILTER (label = 'Maintenance') OVER upto AS lm,
           count(*) FILTER (label = 'Maintenance') OVER whole AS m
    FROM ({FEATURE_VALUES})
    WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, value AS split_value,
       (l * 2 * (lm / l) * (1 - lm / l) + r * 2 * ((m - lm) / r) * (1 - (m - lm) / r)) / (l + r) AS impurity,
       l AS left_rows, lm AS left_maintenance, r AS right_rows, m - lm AS right_maintenance
FROM sides WHERE r > 0
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY impurity::DECIMAL(18, 14), value) = 1
"""
