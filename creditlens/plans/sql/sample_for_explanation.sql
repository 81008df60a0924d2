-- The 100 distinct response ids with the smallest seeded md5 hash (seed 42).
SELECT response_id FROM (SELECT DISTINCT response_id FROM survey_responses)
ORDER BY ('0x' || substr(md5('42:' || response_id::VARCHAR), 1, 15))::BIGINT, response_id
LIMIT 100
