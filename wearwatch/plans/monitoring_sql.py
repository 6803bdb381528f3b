"""DuckDB reference SQL for the monitoring queries, run over views named after the input tables."""

from wearwatch.domain import FEATURES
from wearwatch.plans.archive_sql import USABLE_ROWS
from wearwatch.plans.matrix_sql import (
    DISTINCT_MATRIX,
    MAINTENANCE_EVENTS,
    MAINTENANCE_LABEL_WINDOW,
)
from wearwatch.plans.scoring_sql import (
    CURRENT_MODEL,
    FLEET_DAY_SCORES,
    day_scores_sql,
    tree_traversal_sql,
)

_OUTCOMES = """
count(*) FILTER (label = 'NoMaintenance' AND predicted_label = 'NoMaintenance') AS tn,
count(*) FILTER (label = 'NoMaintenance' AND predicted_label = 'Maintenance') AS fp,
count(*) FILTER (label = 'Maintenance' AND predicted_label = 'NoMaintenance') AS fn,
count(*) FILTER (label = 'Maintenance' AND predicted_label = 'Maintenance') AS tp,
(tn + tp) / nullif(tn + fp + fn + tp, 0) AS accuracy,
tp / nullif(tp + fn, 0) AS recall_1, tp / nullif(tp + fp, 0) AS precision_1
"""
_ACTUAL_LABEL = "if(events > 0, 'Maintenance', 'NoMaintenance')"
_ALL_MODELS = "SELECT DISTINCT model_id FROM tree_nodes"
_PREVIOUS_MODEL = (
    f"SELECT max(model_id) FROM tree_nodes WHERE model_id < ({CURRENT_MODEL})"
)
_BOUNDS = ", ".join(
    f"max(turn.cut) FILTER (turn.tested = {index} AND NOT turn.went_left) AS {name}_above, "
    f"min(turn.cut) FILTER (turn.tested = {index} AND turn.went_left) AS {name}_upto"
    for index, name in enumerate(FEATURES)
)
_WITHIN_BOUNDS = " AND ".join(
    f"coalesce({name}::DOUBLE > {name}_above, true) AND coalesce({name}::DOUBLE <= {name}_upto, true)"
    for name in FEATURES
)

SAVED_MODEL_COMPARISON = f"""
SELECT *, (rank() OVER (ORDER BY tn + tp DESC))::INT AS place
FROM (SELECT model_id, {_OUTCOMES}
      FROM ({_ALL_MODELS}) LEFT JOIN ({tree_traversal_sql(USABLE_ROWS, _ALL_MODELS)}) USING (model_id) GROUP BY model_id)
"""

TREE_LEAF_RULES = f"""
WITH RECURSIVE paths AS (
    SELECT model_id, node_no, [NULL]::STRUCT(tested INT, cut DOUBLE, went_left BOOLEAN)[] AS turns
    FROM tree_nodes WHERE node_no = 0
    UNION ALL
    SELECT model_id, if(went_left, left_child, right_child),
           list_append(turns, {{tested: feature_index, cut: threshold, went_left: went_left}})
    FROM (SELECT *, unnest([true, false]) AS went_left
          FROM paths JOIN tree_nodes USING (model_id, node_no) WHERE left_child <> -1)
),
rules AS (
    SELECT model_id, node_no, depth, {_BOUNDS}, if(prediction = 1, 'Maintenance', 'NoMaintenance') AS predicted_label
    FROM (SELECT model_id, node_no, prediction, (len(turns) - 1)::INT AS depth, unnest(turns) AS turn
          FROM paths JOIN tree_nodes USING (model_id, node_no) WHERE left_child = -1)
    GROUP BY model_id, node_no, depth, prediction
),
usable AS MATERIALIZED ({USABLE_ROWS})
SELECT *, (SELECT count(*) FROM usable WHERE {_WITHIN_BOUNDS}) AS covered_rows FROM rules
"""

LEAF_OUTCOMES = f"""
SELECT node_no, class_counts[1] + class_counts[2] AS train_rows, class_counts[2] / train_rows AS train_share,
       count(leaf) AS seen_rows, count(*) FILTER (label = 'Maintenance') AS maintenance_rows,
       maintenance_rows / nullif(seen_rows, 0) AS seen_share
FROM (SELECT * FROM tree_nodes WHERE model_id = ({CURRENT_MODEL}) AND left_child = -1)
LEFT JOIN ({tree_traversal_sql(DISTINCT_MATRIX)}) ON leaf = node_no
GROUP BY node_no, class_counts
"""

MODEL_ACCURACY_BY_SCOPE = f"""
SELECT scope, member, {_OUTCOMES}
FROM (SELECT unnest(['aircraft', 'month', 'fleet']) AS scope,
             unnest([aircraft, strftime(day, '%Y-%m'), 'all']) AS member,
             predicted_label, {_ACTUAL_LABEL} AS label
      FROM ({FLEET_DAY_SCORES}) LEFT JOIN ({MAINTENANCE_LABEL_WINDOW}) USING (aircraft, day))
GROUP BY scope, member
"""

EVENT_WARNING_LEAD_TIME = f"""
SELECT e.interruption_id, e.aircraft, e.day, count(s.day)::INT AS scored_days,
       (count(*) FILTER (predicted_label = 'Maintenance'))::INT AS alert_days,
       (e.day - min(s.day) FILTER (predicted_label = 'Maintenance'))::INT AS lead_days,
       CASE WHEN alert_days > 0 THEN 'warned' WHEN scored_days > 0 THEN 'missed' ELSE 'unobserved' END AS outcome
FROM ({MAINTENANCE_EVENTS}) e
LEFT JOIN ({FLEET_DAY_SCORES}) s ON s.aircraft = e.aircraft AND s.day BETWEEN e.day - 6 AND e.day
GROUP BY e.interruption_id, e.aircraft, e.day
"""

ALERT_EPISODES = f"""
WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY aircraft ORDER BY day) AS gap FROM ({FLEET_DAY_SCORES})
),
runs AS (
    SELECT *, count(*) FILTER (predicted_label = 'NoMaintenance' OR gap > 7)
              OVER (PARTITION BY aircraft ORDER BY day) AS breaks
    FROM gaps
),
episodes AS (
    SELECT aircraft, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS alert_days,
           max(probability) AS peak_probability
    FROM runs WHERE predicted_label = 'Maintenance' GROUP BY aircraft, breaks
)
SELECT *, (SELECT count(*) FROM ({MAINTENANCE_EVENTS}) e
           WHERE e.aircraft = episodes.aircraft AND e.day BETWEEN first_day AND last_day + 6) AS events
FROM episodes
"""

MODEL_CHANGE_IMPACT = f"""
SELECT aircraft, day, earlier.predicted_label AS old_label, later.predicted_label AS new_label,
       {_ACTUAL_LABEL} AS actual_label, new_label = actual_label AS improved
FROM ({day_scores_sql(_PREVIOUS_MODEL)}) earlier JOIN ({FLEET_DAY_SCORES}) later USING (aircraft, day)
LEFT JOIN ({MAINTENANCE_LABEL_WINDOW}) USING (aircraft, day)
WHERE old_label <> new_label
"""
