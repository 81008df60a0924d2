-- MAE, MSE, RMSE and R squared of logged probabilities against the outcome.
WITH s AS (SELECT DISTINCT * FROM score_log WHERE actual IS NOT NULL AND probability IS NOT NULL)
SELECT model_name, model_version, dataset, count(*) AS n,
       avg(abs(actual - probability)) AS mae, avg((actual - probability) ^ 2) AS mse,
       sqrt(avg((actual - probability) ^ 2)) AS rmse,
       CASE WHEN var_pop(actual) > 0 THEN 1 - sum((actual - probability) ^ 2) / (var_pop(actual) * count(*)) END AS r2
FROM s GROUP BY ALL
