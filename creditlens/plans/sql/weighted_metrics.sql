-- Accuracy and support-weighted precision, recall and F1 per model version and dataset.
WITH s AS (SELECT DISTINCT * FROM score_log WHERE actual IS NOT NULL),
k AS (
  SELECT s.model_name, s.model_version, s.dataset, c.cls,
         count(*) FILTER (s.actual = c.cls AND s.predicted = c.cls) AS tp,
         count(*) FILTER (s.actual <> c.cls AND s.predicted = c.cls) AS fp,
         count(*) FILTER (s.actual = c.cls AND s.predicted <> c.cls) AS fn,
         count(*) AS n
  FROM s CROSS JOIN (VALUES (0), (1)) c(cls) GROUP BY ALL
),
p AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS pr,
            CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS re, (tp + fn)::DOUBLE / n AS w
  FROM k
)
SELECT model_name, model_version, dataset,
       sum(tp) FILTER (cls = 1)::DOUBLE / any_value(n) + sum(tp) FILTER (cls = 0)::DOUBLE / any_value(n) AS accuracy,
       sum(pr * w) AS precision, sum(re * w) AS recall,
       sum(CASE WHEN pr + re > 0 THEN 2 * pr * re / (pr + re) ELSE 0 END * w) AS f1
FROM p GROUP BY ALL
