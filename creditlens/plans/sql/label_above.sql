-- Target when daily sales strictly exceed 100,000; null gives 0.
SELECT DISTINCT response_id, CAST(CASE WHEN daily_sales > 100000 THEN 1 ELSE 0 END AS INTEGER) AS target
FROM survey_responses
