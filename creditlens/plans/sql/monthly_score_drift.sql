-- Live traffic per model version and month: volume, mean probability, positive share.
SELECT model_name, model_version, date_trunc('month', scored_at)::DATE AS month, count(*) AS n,
       avg(probability) AS mean_probability, avg(CASE WHEN predicted = 1 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM (SELECT DISTINCT * FROM score_log WHERE dataset = 'live') GROUP BY ALL
