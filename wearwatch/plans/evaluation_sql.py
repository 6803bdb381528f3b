"""DuckDB reference SQL for the evaluation queries, over views named after the input tables."""

# Parquet statistics exclude NaN, so DuckDB may optimize away a range predicate that only NaN would fail.
_SCORED_PAIRS = """
SELECT * FROM evaluation_pairs WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
"""

CONFUSION_MATRIX = """
SELECT run_id, ['NoMaintenance', 'Maintenance'][class + 1] AS actual,
       count(*) FILTER (label = class AND prediction = 0) AS predicted_0,
       count(*) FILTER (label = class AND prediction = 1) AS predicted_1
FROM (SELECT *, unnest([0, 1]) AS class FROM evaluation_pairs WHERE label IN (0, 1) AND prediction IN (0, 1))
GROUP BY run_id, class
"""

CLASSIFICATION_METRICS = """
SELECT run_id, count(hit) AS pairs, count(*) - count(hit) AS ignored, avg(hit) AS accuracy,
       avg(hit) FILTER (label = 0) AS recall_0, avg(hit) FILTER (label = 1) AS recall_1,
       avg(hit) FILTER (prediction = 0) AS precision_0, avg(hit) FILTER (prediction = 1) AS precision_1
FROM (SELECT *, CASE WHEN label IN (0, 1) AND prediction IN (0, 1) THEN (label = prediction)::INT END AS hit
      FROM evaluation_pairs)
GROUP BY run_id
"""

THRESHOLD_SWEEP = f"""
SELECT run_id, threshold, tp, fp, tp / (tp + fp) AS "precision", tp / nullif(positives, 0) AS recall,
       fp / nullif(negatives, 0) AS false_alarm_rate
FROM (SELECT DISTINCT run_id, probability AS threshold,
             count(*) FILTER (label = 1) OVER alarms AS tp, count(*) FILTER (label = 0) OVER alarms AS fp,
             count(*) FILTER (label = 1) OVER run AS positives, count(*) FILTER (label = 0) OVER run AS negatives
      FROM ({_SCORED_PAIRS})
      WINDOW run AS (PARTITION BY run_id), alarms AS (PARTITION BY run_id ORDER BY probability DESC))
"""

CHEAPEST_ALARM_THRESHOLD = f"""
SELECT run_id, threshold, positives - tp AS missed, fp AS false_alarms, 5 * missed + false_alarms AS cost
FROM (SELECT run_id, threshold, tp, fp FROM ({THRESHOLD_SWEEP})
      UNION ALL SELECT DISTINCT run_id, NULL, 0, 0 FROM ({_SCORED_PAIRS}))
JOIN (SELECT run_id, count(*) FILTER (label = 1) AS positives FROM ({_SCORED_PAIRS}) GROUP BY ALL) USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY cost, tp + fp) = 1
"""

SCORE_CALIBRATION = f"""
SELECT run_id, least(floor(probability * 10), 9)::INT AS band, count(*) AS cases,
       avg(probability) AS mean_probability, avg(label) AS maintenance_share
FROM ({_SCORED_PAIRS}) GROUP BY ALL
"""

# Compute AUC from the Mann-Whitney statistic of the positives' mid-ranks.
ROC_AUC = f"""
SELECT run_id, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc,
       avg((probability - label) ** 2) AS brier
FROM (SELECT *, rank() OVER (PARTITION BY run_id ORDER BY probability)
                + (count(*) OVER (PARTITION BY run_id, probability) - 1) / 2 AS mid_rank
      FROM ({_SCORED_PAIRS}))
GROUP BY run_id
"""
