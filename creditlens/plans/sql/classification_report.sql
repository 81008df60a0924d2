-- Per-class, accuracy, macro and weighted rows per model version and dataset.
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
            CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS re, tp + fn AS support
  FROM k
),
f AS (SELECT *, CASE WHEN pr + re > 0 THEN 2 * pr * re / (pr + re) ELSE 0 END AS f1 FROM p)
SELECT model_name, model_version, dataset, cls::VARCHAR AS row_label, pr AS precision, re AS recall, f1, support
FROM f
UNION ALL
SELECT model_name, model_version, dataset, 'accuracy', NULL, NULL, sum(tp)::DOUBLE / any_value(n), any_value(n)
FROM f GROUP BY ALL
UNION ALL
SELECT model_name, model_version, dataset, 'macro avg', avg(pr), avg(re), avg(f1), any_value(n) FROM f GROUP BY ALL
UNION ALL
SELECT model_name, model_version, dataset, 'weighted avg', sum(pr * support) / any_value(n),
       sum(re * support) / any_value(n), sum(f1 * support) / any_value(n), any_value(n)
FROM f GROUP BY ALL
