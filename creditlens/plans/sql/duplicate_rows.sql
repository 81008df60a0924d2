-- Rows, distinct rows and distinct keys of each delivered table.
SELECT 'survey_responses' AS table_name, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS n_distinct,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS n_repeated,
       count(*) - count(DISTINCT response_id) AS n_key_repeated
FROM survey_responses
UNION ALL
SELECT 'sales_records', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_records)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_records)),
       count(*) - count(DISTINCT record_id)
FROM sales_records
UNION ALL
SELECT 'score_log', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM score_log)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM score_log)),
       count(*) - count(DISTINCT score_id)
FROM score_log
UNION ALL
SELECT 'survey_uploads', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_uploads)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_uploads)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT upload_id, line_no FROM survey_uploads))
FROM survey_uploads
