-- Arrival lateness per bucket for distinct survey responses and sales.
WITH buckets(bucket, lo) AS (VALUES ('under_1h', 0), ('1h_to_1d', 3600), ('1d_to_7d', 86400),
                                    ('7d_to_30d', 604800), ('over_30d', 2592000)),
lat AS (
  SELECT 'survey_responses' AS table_name, date_diff('second', submitted_at, received_at) AS s
  FROM (SELECT DISTINCT response_id, submitted_at, received_at FROM survey_responses)
  UNION ALL
  SELECT 'sales_records', date_diff('second', sold_at, recorded_at)
  FROM (SELECT DISTINCT record_id, sold_at, recorded_at FROM sales_records)
),
b AS (
  SELECT table_name,
         CASE WHEN s >= 2592000 THEN 'over_30d' WHEN s >= 604800 THEN '7d_to_30d' WHEN s >= 86400 THEN '1d_to_7d'
              WHEN s >= 3600 THEN '1h_to_1d' ELSE 'under_1h' END AS bucket
  FROM lat
),
t AS (SELECT table_name, count(*) AS total FROM b GROUP BY 1)
SELECT t.table_name, buckets.bucket, count(b.bucket) AS n, count(b.bucket)::DOUBLE / t.total AS share
FROM t CROSS JOIN buckets
LEFT JOIN b ON b.table_name = t.table_name AND b.bucket = buckets.bucket
GROUP BY t.table_name, buckets.bucket, t.total
