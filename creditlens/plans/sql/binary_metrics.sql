-- Accuracy and class-1 precision, recall and F1 per model version and dataset.
WITH s AS (SELECT DISTINCT * FROM score_log WHERE actual IS NOT NULL),
c AS (
  SELECT model_name, model_version, dataset, count(*) AS n,
         count(*) FILTER (actual = 1 AND predicted = 1) AS tp, count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
         count(*) FILTER (actual = 1 AND predicted = 0) AS fn, count(*) FILTER (actual = 0 AND predicted = 0) AS tn
  FROM s GROUP BY ALL
),
m AS (
  SELECT *, (tp + tn)::DOUBLE / n AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS recall
  FROM c
)
SELECT model_name, model_version, dataset, n, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM m
