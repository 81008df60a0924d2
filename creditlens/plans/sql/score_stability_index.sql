-- Population stability index of live probabilities per model version and month against
-- the version's test-set probabilities, ten equal bins, shares floored at 1e-4.
WITH s AS (
  SELECT model_name, model_version, dataset, date_trunc('month', scored_at)::DATE AS month,
         CAST(least(floor(probability * 10.0) + 1, 10) AS INTEGER) AS bin
  FROM (SELECT DISTINCT * FROM score_log WHERE probability IS NOT NULL)
),
t AS (
  SELECT model_name, model_version, bin, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY model_name, model_version) AS p_test
  FROM s WHERE dataset = 'test' GROUP BY 1, 2, 3
),
l AS (SELECT model_name, model_version, month, bin, count(*) AS n FROM s WHERE dataset = 'live' GROUP BY ALL),
m AS (SELECT model_name, model_version, month, sum(n) AS n_live FROM l GROUP BY ALL),
g AS (SELECT m.*, b.bin FROM m CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11)) b)
SELECT g.model_name, g.model_version, g.month, CAST(any_value(g.n_live) AS BIGINT) AS n_live,
       sum((greatest(coalesce(l.n, 0)::DOUBLE / g.n_live, 1e-4) - greatest(coalesce(t.p_test, 0), 1e-4))
           * ln(greatest(coalesce(l.n, 0)::DOUBLE / g.n_live, 1e-4) / greatest(coalesce(t.p_test, 0), 1e-4))) AS psi
FROM g JOIN (SELECT DISTINCT model_name, model_version FROM t) v ON v.model_name = g.model_name AND v.model_version = g.model_version
LEFT JOIN t ON t.model_name = g.model_name AND t.model_version = g.model_version AND t.bin = g.bin
LEFT JOIN l ON l.model_name = g.model_name AND l.model_version = g.model_version AND l.month = g.month AND l.bin = g.bin
GROUP BY g.model_name, g.model_version, g.month
