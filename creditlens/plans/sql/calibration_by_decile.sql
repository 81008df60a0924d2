-- Predicted and observed positive rates per model and probability tenth.
SELECT model_name, CAST(least(floor(probability * 10.0) + 1, 10) AS INTEGER) AS bin, count(*) AS n,
       avg(probability) AS mean_probability, avg(actual::DOUBLE) AS observed_rate
FROM (SELECT DISTINCT * FROM score_log WHERE probability IS NOT NULL AND actual IS NOT NULL)
GROUP BY ALL
