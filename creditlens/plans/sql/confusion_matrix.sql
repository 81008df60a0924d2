-- Counts by actual and predicted class per model version and dataset, zero cells included.
WITH s AS (SELECT DISTINCT * FROM score_log WHERE actual IS NOT NULL),
g AS (SELECT DISTINCT model_name, model_version, dataset FROM s),
cells(actual, predicted) AS (VALUES (0, 0), (0, 1), (1, 0), (1, 1))
SELECT g.model_name, g.model_version, g.dataset, c.actual, c.predicted, count(s.score_id) AS n
FROM g CROSS JOIN cells c
LEFT JOIN s ON s.model_name = g.model_name AND s.model_version = g.model_version AND s.dataset = g.dataset
           AND s.actual = c.actual AND s.predicted = c.predicted
GROUP BY ALL
