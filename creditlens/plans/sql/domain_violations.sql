-- Distinct stripped categorical values that are not allowed codes (null included).
WITH d AS (SELECT DISTINCT * FROM survey_responses),
long AS (
  SELECT 'business_type' AS column_name, business_type AS raw FROM d UNION ALL
  SELECT 'location_type', location_type FROM d UNION ALL
  SELECT 'ownership_type', ownership_type FROM d UNION ALL
  SELECT 'education_level', education_level FROM d UNION ALL
  SELECT 'customer_segment', customer_segment FROM d UNION ALL
  SELECT 'payment_methods', payment_methods FROM d UNION ALL
  SELECT 'business_registration', business_registration FROM d
),
s AS (
  SELECT column_name,
         regexp_replace(raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS value
  FROM long
),
allowed(column_name, code) AS (VALUES
  ('business_type', 'retail'), ('business_type', 'service'), ('business_type', 'wholesale'),
  ('location_type', 'mall'), ('location_type', 'street'), ('location_type', 'standalone'), ('location_type', 'market'),
  ('ownership_type', 'sole_proprietor'), ('ownership_type', 'partnership'), ('ownership_type', 'limited_company'),
  ('education_level', 'certificate'), ('education_level', 'diploma'), ('education_level', 'bachelors'),
  ('education_level', 'masters'), ('education_level', 'phd'),
  ('customer_segment', 'low_income'), ('customer_segment', 'middle_income'), ('customer_segment', 'high_income'),
  ('payment_methods', 'cash_only'), ('payment_methods', 'cash_mobile'), ('payment_methods', 'all_methods'),
  ('business_registration', 'registered'), ('business_registration', 'not_registered'))
SELECT column_name, value, count(*) AS n_rows
FROM s
WHERE value IS NULL OR NOT EXISTS (SELECT 1 FROM allowed a WHERE a.column_name = s.column_name AND a.code = s.value)
GROUP BY column_name, value
