-- Dense row numbers of distinct responses by submission time, then id.
SELECT response_id, row_number() OVER (ORDER BY submitted_at, response_id) - 1 AS row_id
FROM (SELECT DISTINCT response_id, submitted_at FROM survey_responses)
