-- Three stratified folds: rank by response id within each label, mod 3.
WITH l AS (
  SELECT DISTINCT response_id, CAST(CASE WHEN daily_sales >= 5000 THEN 1 ELSE 0 END AS INTEGER) AS qualified_status
  FROM survey_responses
)
SELECT response_id, qualified_status,
       CAST((row_number() OVER (PARTITION BY qualified_status ORDER BY response_id) - 1) % 3 AS INTEGER) AS fold
FROM l
