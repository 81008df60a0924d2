-- Test-set metrics per model version in long form.
WITH s AS (SELECT DISTINCT * FROM score_log WHERE actual IS NOT NULL AND dataset = 'test'),
c AS (
  SELECT model_name, model_version, count(*) AS n,
         count(*) FILTER (actual = 1 AND predicted = 1) AS tp, count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
         count(*) FILTER (actual = 1 AND predicted = 0) AS fn, count(*) FILTER (actual = 0 AND predicted = 0) AS tn
  FROM s GROUP BY ALL
),
m AS (
  SELECT *, (tp + tn)::DOUBLE / n AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS recall
  FROM c
),
v AS (SELECT model_name, model_version, actual, CASE WHEN model_name = 'svm' THEN raw_score ELSE probability END AS score FROM s),
v2 AS (SELECT * FROM v WHERE score IS NOT NULL),
a AS (
  SELECT p.model_name, p.model_version,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
           / (any_value(t.np) * any_value(t.nn)) AS auc
  FROM v2 p JOIN v2 n USING (model_name, model_version)
  JOIN (SELECT model_name, model_version, count(*) FILTER (actual = 1) AS np, count(*) FILTER (actual = 0) AS nn FROM v2 GROUP BY ALL) t
    USING (model_name, model_version)
  WHERE p.actual = 1 AND n.actual = 0 GROUP BY ALL
)
SELECT model_name, model_version, metric, value FROM (
  SELECT m.model_name, m.model_version, accuracy, precision, recall,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
         a.auc
  FROM m LEFT JOIN a USING (model_name, model_version)
) UNPIVOT INCLUDE NULLS (value FOR metric IN (accuracy, precision, recall, f1, auc))
