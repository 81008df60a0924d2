-- Fitted means, sds and code lists of survey preprocessing.
WITH d AS (SELECT DISTINCT * FROM survey_responses),
v_business_type AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT coalesce(regexp_replace(business_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing') AS v FROM d)),
v_location_type AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT coalesce(regexp_replace(location_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing') AS v FROM d)),
v_ownership_type AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT coalesce(regexp_replace(ownership_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing') AS v FROM d)),
v_education_level AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT coalesce(regexp_replace(education_level, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing') AS v FROM d)),
v_customer_segment AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT coalesce(regexp_replace(customer_segment, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing') AS v FROM d)),
v_payment_methods AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT coalesce(regexp_replace(payment_methods, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing') AS v FROM d)),
v_business_registration AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT coalesce(regexp_replace(business_registration, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing') AS v FROM d))
SELECT column_name, 'numeric' AS kind, NULL::VARCHAR AS value, NULL::INTEGER AS code, mean, sd FROM (
SELECT 'age' AS column_name, avg(age) AS mean, sqrt(var_pop(age) * count(age) / count(*)) AS sd FROM d
  UNION ALL SELECT 'years_experience' AS column_name, avg(years_experience) AS mean, sqrt(var_pop(years_experience) * count(years_experience) / count(*)) AS sd FROM d
  UNION ALL SELECT 'years_location' AS column_name, avg(years_location) AS mean, sqrt(var_pop(years_location) * count(years_location) / count(*)) AS sd FROM d
  UNION ALL SELECT 'weekday_hours' AS column_name, avg(weekday_hours) AS mean, sqrt(var_pop(weekday_hours) * count(weekday_hours) / count(*)) AS sd FROM d
  UNION ALL SELECT 'weekend_hours' AS column_name, avg(weekend_hours) AS mean, sqrt(var_pop(weekend_hours) * count(weekend_hours) / count(*)) AS sd FROM d
  UNION ALL SELECT 'total_inventory' AS column_name, avg(total_inventory) AS mean, sqrt(var_pop(total_inventory) * count(total_inventory) / count(*)) AS sd FROM d
  UNION ALL SELECT 'monthly_purchases' AS column_name, avg(monthly_purchases) AS mean, sqrt(var_pop(monthly_purchases) * count(monthly_purchases) / count(*)) AS sd FROM d
  UNION ALL SELECT 'daily_sales' AS column_name, avg(daily_sales) AS mean, sqrt(var_pop(daily_sales) * count(daily_sales) / count(*)) AS sd FROM d
  UNION ALL SELECT 'monthly_revenue' AS column_name, avg(monthly_revenue) AS mean, sqrt(var_pop(monthly_revenue) * count(monthly_revenue) / count(*)) AS sd FROM d
  UNION ALL SELECT 'total_employees' AS column_name, avg(total_employees) AS mean, sqrt(var_pop(total_employees) * count(total_employees) / count(*)) AS sd FROM d
)
UNION ALL
SELECT 'business_type', 'categorical', v, code, NULL::DOUBLE, NULL::DOUBLE FROM v_business_type
UNION ALL
SELECT 'location_type', 'categorical', v, code, NULL::DOUBLE, NULL::DOUBLE FROM v_location_type
UNION ALL
SELECT 'ownership_type', 'categorical', v, code, NULL::DOUBLE, NULL::DOUBLE FROM v_ownership_type
UNION ALL
SELECT 'education_level', 'categorical', v, code, NULL::DOUBLE, NULL::DOUBLE FROM v_education_level
UNION ALL
SELECT 'customer_segment', 'categorical', v, code, NULL::DOUBLE, NULL::DOUBLE FROM v_customer_segment
UNION ALL
SELECT 'payment_methods', 'categorical', v, code, NULL::DOUBLE, NULL::DOUBLE FROM v_payment_methods
UNION ALL
SELECT 'business_registration', 'categorical', v, code, NULL::DOUBLE, NULL::DOUBLE FROM v_business_registration
