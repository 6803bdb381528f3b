"""DuckDB reference SQL for the scoring queries, run over views named after the input tables."""

from wearwatch.plans.matrix_sql import (
    FEATURE_ROWS,
    LOADED_UTILIZATION,
    VALID_UTILIZATION,
)
from wearwatch.plans.sensors_sql import (
    FLIGHT_SENSOR_MEANS,
    READINGS_WITHOUT_TAIL,
    SENSOR_DAILY_MEAN,
    parse_ddmmyy,
    round_to_float32,
)

CURRENT_MODEL = "SELECT max(model_id) FROM tree_nodes"


def tree_traversal_sql(rows_sql: str, model_ids_sql: str = CURRENT_MODEL) -> str:
    """Build SQL that traverses each selected tree from root to leaf for every input row."""
    return f"""
    WITH RECURSIVE walk AS (
        SELECT r AS item, unnest((SELECT list(DISTINCT id) FROM ({model_ids_sql}) chosen(id))) AS model_id,
               0 AS node_no, [0] AS node_path, []::VARCHAR[] AS used
        FROM ({rows_sql}) r
        UNION ALL
        SELECT item, model_id, child, list_append(node_path, child),
               if(list_contains(used, tested), used, list_append(used, tested))
        FROM (SELECT *, ['fh', 'fc', 'dm', 'sensor_avg'][feature_index + 1] AS tested,
                     if([{round_to_float32("item.fh")}, item.fc::DOUBLE, item.dm::DOUBLE,
                         {round_to_float32("item.sensor_avg")}][feature_index + 1] <= threshold,
                        left_child, right_child) AS child
              FROM walk JOIN tree_nodes USING (model_id, node_no) WHERE left_child <> -1)
    )
    SELECT unnest(item), model_id, node_path, node_no AS leaf, used AS features_used,
           class_counts[2] / (class_counts[1] + class_counts[2]) AS probability,
           if(prediction = 1, 'Maintenance', 'NoMaintenance') AS predicted_label
    FROM walk JOIN tree_nodes USING (model_id, node_no) WHERE left_child = -1
    """


def day_scores_sql(model_id_sql: str = CURRENT_MODEL) -> str:
    """Build SQL that scores each aircraft-day with one model. Maintenance sorts first, so min() prefers it."""
    return f"""
    SELECT aircraft, day, max(probability) AS probability, min(predicted_label) AS predicted_label
    FROM ({tree_traversal_sql(FEATURE_ROWS, model_id_sql)}) GROUP BY aircraft, day
    """


FLEET_DAY_SCORES = day_scores_sql()

DATED_REQUESTS = f"SELECT *, {parse_ddmmyy('day_text')} AS day FROM score_requests"

REQUEST_COUNTS = (
    f"SELECT aircraft, day, count(*) AS requests FROM ({DATED_REQUESTS}) GROUP BY ALL"
)

REQUEST_ANSWERS = f"""
SELECT request_id, aircraft, day,
       CASE WHEN day IS NULL THEN 'bad_day' WHEN logged IS NULL THEN 'no_utilization'
            WHEN predicted_label IS NULL THEN 'no_sensor' ELSE 'ok' END AS status,
       predicted_label
FROM ({DATED_REQUESTS})
LEFT JOIN (SELECT DISTINCT aircraft, day, true AS logged FROM ({VALID_UTILIZATION})) USING (aircraft, day)
LEFT JOIN ({FLEET_DAY_SCORES}) USING (aircraft, day)
"""

MOST_REQUESTED_DAY_ANSWER = f"""
WITH favourite AS (
    SELECT day_text, min(request_id) AS request_id FROM score_requests
    WHERE aircraft IS NOT NULL AND day_text IS NOT NULL
    GROUP BY aircraft, day_text ORDER BY count(*) DESC, min(request_id) LIMIT 1
)
SELECT aircraft, day_text, status, CASE WHEN status = 'ok' THEN readings END AS readings,
       CASE WHEN status = 'ok' THEN sensor_avg END AS sensor_avg, predicted_label
FROM favourite JOIN ({REQUEST_ANSWERS}) USING (request_id) LEFT JOIN ({SENSOR_DAILY_MEAN}) USING (aircraft, day)
"""

EXPLAINED_PREDICTIONS = f"""
SELECT DISTINCT aircraft, day, fh, fc, dm, node_path, leaf, features_used, predicted_label
FROM ({tree_traversal_sql(FEATURE_ROWS)})
"""

DAILY_RISK_RANKING = f"""
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY probability DESC, aircraft))::INT AS place,
       aircraft, probability, predicted_label, count(*) OVER (PARTITION BY day) AS scored_aircraft
FROM ({FLEET_DAY_SCORES}) QUALIFY place <= 10
"""

REQUESTED_READINGS = f"SELECT * FROM ({READINGS_WITHOUT_TAIL}) JOIN ({REQUEST_COUNTS}) USING (aircraft, day)"

REQUESTED_UTILIZATION = (
    f"SELECT * FROM ({VALID_UTILIZATION}) JOIN ({REQUEST_COUNTS}) USING (aircraft, day)"
)

REQUEST_READINESS = f"""
WITH landed AS (
    SELECT aircraft, day, modified_at FROM ({FLIGHT_SENSOR_MEANS}) JOIN sensor_files USING (path)
)
SELECT request_id, aircraft, day, requested_at,
       CASE WHEN day IS NULL THEN 'bad_day'
            WHEN count(*) FILTER (loaded_at <= requested_at) = 0 THEN 'no_utilization'
            WHEN count(*) FILTER (modified_at <= requested_at) = 0 THEN 'no_sensor' ELSE 'ok' END AS status_when_asked,
       min(greatest(loaded_at, modified_at)) FILTER (loaded_at IS NOT NULL AND modified_at IS NOT NULL) AS answerable_at
FROM ({DATED_REQUESTS}) LEFT JOIN ({LOADED_UTILIZATION}) USING (aircraft, day) LEFT JOIN landed USING (aircraft, day)
GROUP BY request_id, aircraft, day, requested_at
"""
