-- Twenty equal probability bins per model, empty bins included.
WITH s AS (SELECT DISTINCT * FROM score_log WHERE probability IS NOT NULL),
b AS (SELECT model_name, CAST(least(floor(probability * 20.0) + 1, 20) AS INTEGER) AS bin FROM s),
g AS (SELECT DISTINCT model_name FROM s)
SELECT g.model_name, k.bin, (k.bin - 1) / 20.0 AS lower, k.bin / 20.0 AS upper, count(b.bin) AS n
FROM g CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21)) k
LEFT JOIN b ON b.model_name = g.model_name AND b.bin = k.bin
GROUP BY ALL
