-- For every upload and expected column, whether some mapped header position names it.
WITH h AS (
  SELECT upload_id,
         string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', ''), ',') AS names
  FROM survey_uploads WHERE line_no = 0
),
p AS (
  SELECT upload_id,
         regexp_replace(unnest(names), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS header
  FROM h
),
m AS (SELECT alias, arg_max(canonical, seq) AS canonical FROM field_aliases GROUP BY alias),
mapped AS (SELECT DISTINCT upload_id, coalesce(m.canonical, header) AS column_name FROM p LEFT JOIN m ON m.alias = p.header),
expected(column_name) AS (VALUES ('response_ref'), ('agent_code'), ('collected_on'), ('age'), ('years_experience'),
  ('years_location'), ('weekday_hours'), ('weekend_hours'), ('total_inventory'), ('monthly_purchases'), ('daily_sales'),
  ('monthly_revenue'), ('total_employees'), ('business_type'), ('location_type'), ('ownership_type'),
  ('education_level'), ('customer_segment'), ('payment_methods'), ('business_registration'))
SELECT u.upload_id, e.column_name, m.column_name IS NOT NULL AS present
FROM (SELECT DISTINCT upload_id FROM h) u CROSS JOIN expected e
LEFT JOIN mapped m ON m.upload_id = u.upload_id AND m.column_name = e.column_name
