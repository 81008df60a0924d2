-- ROC points per model version on the test dataset, from (0, 0), one per distinct score descending.
WITH s AS (
  SELECT model_name, model_version, actual,
         CASE WHEN model_name = 'svm' THEN raw_score ELSE probability END AS score
  FROM (SELECT DISTINCT * FROM score_log WHERE actual IS NOT NULL AND dataset = 'test')
),
v AS (SELECT * FROM s WHERE score IS NOT NULL),
t AS (SELECT model_name, model_version, count(*) FILTER (actual = 1) AS P, count(*) FILTER (actual = 0) AS N FROM v GROUP BY ALL),
d AS (
  SELECT model_name, model_version, score, count(*) FILTER (actual = 1) AS pos, count(*) FILTER (actual = 0) AS neg
  FROM v GROUP BY ALL
),
c AS (
  SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn
  FROM d WINDOW w AS (PARTITION BY model_name, model_version ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
)
SELECT model_name, model_version, NULL::DOUBLE AS threshold,
       CASE WHEN N > 0 AND P > 0 THEN 0.0 END AS fpr, CASE WHEN N > 0 AND P > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT c.model_name, c.model_version, score::DOUBLE,
       CASE WHEN N > 0 AND P > 0 THEN cn::DOUBLE / N END, CASE WHEN N > 0 AND P > 0 THEN cp::DOUBLE / P END
FROM c JOIN t USING (model_name, model_version)
