-- The five smallest distinct response ids with a few columns.
SELECT DISTINCT response_id, business_id, submitted_at, daily_sales, business_type
FROM survey_responses ORDER BY response_id LIMIT 5
