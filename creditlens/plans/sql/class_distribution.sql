-- Distinct responses per label class with their share.
WITH l AS (
  SELECT DISTINCT response_id, CAST(CASE WHEN daily_sales >= 5000 THEN 1 ELSE 0 END AS INTEGER) AS qualified_status
  FROM survey_responses
)
SELECT qualified_status, count(*) AS n, count(*)::DOUBLE / (SELECT count(*) FROM l) AS share
FROM l GROUP BY qualified_status
