-- Latest version per model: scores logged, time span, test accuracy and F1.
WITH s AS (SELECT DISTINCT * FROM score_log),
l AS (SELECT model_name, arg_max(model_version, CAST(regexp_extract(model_version, '([0-9]+)', 1) AS INTEGER)) AS model_version FROM s GROUP BY 1),
r AS (SELECT s.* FROM s JOIN l USING (model_name, model_version)),
q AS (
  SELECT model_name, model_version, count(*) AS n,
         count(*) FILTER (actual = 1 AND predicted = 1) AS tp, count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
         count(*) FILTER (actual = 1 AND predicted = 0) AS fn, count(*) FILTER (actual = 0 AND predicted = 0) AS tn
  FROM r WHERE dataset = 'test' AND actual IS NOT NULL GROUP BY ALL
),
m AS (
  SELECT *, (tp + tn)::DOUBLE / n AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS p,
         CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS rc
  FROM q
)
SELECT r.model_name, r.model_version, count(*) AS n_scored, min(scored_at) AS first_scored_at, max(scored_at) AS last_scored_at,
       any_value(m.accuracy) AS accuracy, any_value(CASE WHEN p + rc > 0 THEN 2 * p * rc / (p + rc) ELSE 0 END) AS f1
FROM r LEFT JOIN m USING (model_name, model_version)
GROUP BY r.model_name, r.model_version
