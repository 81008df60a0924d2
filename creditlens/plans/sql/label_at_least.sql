-- Qualified when daily sales reach 5000; null gives 0.
SELECT DISTINCT response_id, daily_sales,
       CAST(CASE WHEN daily_sales >= 5000 THEN 1 ELSE 0 END AS INTEGER) AS qualified_status
FROM survey_responses
