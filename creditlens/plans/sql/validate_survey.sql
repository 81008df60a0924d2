-- Every declared survey rule over the stored table, one verdict per rule and column.
SELECT rule, column_name, severity, violations, violations = 0 AS passed FROM (
  SELECT 'required' AS rule, 'age' AS column_name, 'error' AS severity, 0::BIGINT AS violations
  UNION ALL SELECT 'required' AS rule, 'years_experience' AS column_name, 'error' AS severity, 0::BIGINT AS violations
  UNION ALL SELECT 'required' AS rule, 'years_location' AS column_name, 'error' AS severity, 0::BIGINT AS violations
  UNION ALL SELECT 'required' AS rule, 'weekday_hours' AS column_name, 'error' AS severity, 0::BIGINT AS violations
  UNION ALL SELECT 'required' AS rule, 'weekend_hours' AS column_name, 'error' AS severity, 0::BIGINT AS violations
  UNION ALL SELECT 'required' AS rule, 'total_inventory' AS column_name, 'error' AS severity, 0::BIGINT AS violations
  UNION ALL SELECT 'required' AS rule, 'monthly_purchases' AS column_name, 'error' AS severity, 0::BIGINT AS violations
  UNION ALL SELECT 'required' AS rule, 'daily_sales' AS column_name, 'error' AS severity, 0::BIGINT AS violations
  UNION ALL SELECT 'required' AS rule, 'monthly_revenue' AS column_name, 'error' AS severity, 0::BIGINT AS violations
  UNION ALL SELECT 'required' AS rule, 'total_employees' AS column_name, 'error' AS severity, 0::BIGINT AS violations
  UNION ALL SELECT 'required' AS rule, 'business_type' AS column_name, 'error' AS severity, 0::BIGINT AS violations
  UNION ALL SELECT 'required' AS rule, 'location_type' AS column_name, 'error' AS severity, 0::BIGINT AS violations
  UNION ALL SELECT 'required' AS rule, 'ownership_type' AS column_name, 'error' AS severity, 0::BIGINT AS violations
  UNION ALL SELECT 'required' AS rule, 'education_level' AS column_name, 'error' AS severity, 0::BIGINT AS violations
  UNION ALL SELECT 'required' AS rule, 'customer_segment' AS column_name, 'error' AS severity, 0::BIGINT AS violations
  UNION ALL SELECT 'required' AS rule, 'payment_methods' AS column_name, 'error' AS severity, 0::BIGINT AS violations
  UNION ALL SELECT 'required' AS rule, 'business_registration' AS column_name, 'error' AS severity, 0::BIGINT AS violations
  UNION ALL SELECT 'numeric', 'age', 'error', 0::BIGINT
  UNION ALL SELECT 'numeric', 'years_experience', 'error', 0::BIGINT
  UNION ALL SELECT 'numeric', 'years_location', 'error', 0::BIGINT
  UNION ALL SELECT 'numeric', 'weekday_hours', 'error', 0::BIGINT
  UNION ALL SELECT 'numeric', 'weekend_hours', 'error', 0::BIGINT
  UNION ALL SELECT 'numeric', 'total_inventory', 'error', 0::BIGINT
  UNION ALL SELECT 'numeric', 'monthly_purchases', 'error', 0::BIGINT
  UNION ALL SELECT 'numeric', 'daily_sales', 'error', 0::BIGINT
  UNION ALL SELECT 'numeric', 'monthly_revenue', 'error', 0::BIGINT
  UNION ALL SELECT 'numeric', 'total_employees', 'error', 0::BIGINT
  UNION ALL SELECT 'nulls', 'age', 'warning', (SELECT count(*) - count(age) FROM survey_responses)
  UNION ALL SELECT 'nulls', 'years_experience', 'warning', (SELECT count(*) - count(years_experience) FROM survey_responses)
  UNION ALL SELECT 'nulls', 'years_location', 'warning', (SELECT count(*) - count(years_location) FROM survey_responses)
  UNION ALL SELECT 'nulls', 'weekday_hours', 'warning', (SELECT count(*) - count(weekday_hours) FROM survey_responses)
  UNION ALL SELECT 'nulls', 'weekend_hours', 'warning', (SELECT count(*) - count(weekend_hours) FROM survey_responses)
  UNION ALL SELECT 'nulls', 'total_inventory', 'warning', (SELECT count(*) - count(total_inventory) FROM survey_responses)
  UNION ALL SELECT 'nulls', 'monthly_purchases', 'warning', (SELECT count(*) - count(monthly_purchases) FROM survey_responses)
  UNION ALL SELECT 'nulls', 'daily_sales', 'warning', (SELECT count(*) - count(daily_sales) FROM survey_responses)
  UNION ALL SELECT 'nulls', 'monthly_revenue', 'warning', (SELECT count(*) - count(monthly_revenue) FROM survey_responses)
  UNION ALL SELECT 'nulls', 'total_employees', 'warning', (SELECT count(*) - count(total_employees) FROM survey_responses)
  UNION ALL SELECT 'nulls', 'business_type', 'warning', (SELECT count(*) - count(business_type) FROM survey_responses)
  UNION ALL SELECT 'nulls', 'location_type', 'warning', (SELECT count(*) - count(location_type) FROM survey_responses)
  UNION ALL SELECT 'nulls', 'ownership_type', 'warning', (SELECT count(*) - count(ownership_type) FROM survey_responses)
  UNION ALL SELECT 'nulls', 'education_level', 'warning', (SELECT count(*) - count(education_level) FROM survey_responses)
  UNION ALL SELECT 'nulls', 'customer_segment', 'warning', (SELECT count(*) - count(customer_segment) FROM survey_responses)
  UNION ALL SELECT 'nulls', 'payment_methods', 'warning', (SELECT count(*) - count(payment_methods) FROM survey_responses)
  UNION ALL SELECT 'nulls', 'business_registration', 'warning', (SELECT count(*) - count(business_registration) FROM survey_responses)
  UNION ALL SELECT 'range', 'age', 'error', (SELECT count(*) FROM survey_responses WHERE age IS NOT NULL AND (age < 18 OR age > 100))
  UNION ALL SELECT 'range', 'years_experience', 'error', (SELECT count(*) FROM survey_responses WHERE years_experience IS NOT NULL AND (years_experience < 0 OR years_experience > 50))
  UNION ALL SELECT 'range', 'years_location', 'error', (SELECT count(*) FROM survey_responses WHERE years_location IS NOT NULL AND (years_location < 0 OR years_location > 50))
  UNION ALL SELECT 'range', 'weekday_hours', 'error', (SELECT count(*) FROM survey_responses WHERE weekday_hours IS NOT NULL AND (weekday_hours < 0 OR weekday_hours > 24))
  UNION ALL SELECT 'range', 'weekend_hours', 'error', (SELECT count(*) FROM survey_responses WHERE weekend_hours IS NOT NULL AND (weekend_hours < 0 OR weekend_hours > 24))
  UNION ALL SELECT 'range', 'total_inventory', 'error', (SELECT count(*) FROM survey_responses WHERE total_inventory IS NOT NULL AND (total_inventory < 0 OR total_inventory > 1000000))
  UNION ALL SELECT 'range', 'monthly_purchases', 'error', (SELECT count(*) FROM survey_responses WHERE monthly_purchases IS NOT NULL AND (monthly_purchases < 0 OR monthly_purchases > 1000000))
  UNION ALL SELECT 'range', 'daily_sales', 'error', (SELECT count(*) FROM survey_responses WHERE daily_sales IS NOT NULL AND (daily_sales < 0 OR daily_sales > 100000))
  UNION ALL SELECT 'range', 'monthly_revenue', 'error', (SELECT count(*) FROM survey_responses WHERE monthly_revenue IS NOT NULL AND (monthly_revenue < 0 OR monthly_revenue > 1000000))
  UNION ALL SELECT 'range', 'total_employees', 'error', (SELECT count(*) FROM survey_responses WHERE total_employees IS NOT NULL AND (total_employees < 0 OR total_employees > 1000))
  UNION ALL SELECT 'domain', 'business_type', 'error', (SELECT count(*) FROM survey_responses WHERE coalesce(regexp_replace(business_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') NOT IN ('retail', 'service', 'wholesale'), true))
  UNION ALL SELECT 'domain', 'location_type', 'error', (SELECT count(*) FROM survey_responses WHERE coalesce(regexp_replace(location_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') NOT IN ('mall', 'street', 'standalone', 'market'), true))
  UNION ALL SELECT 'domain', 'ownership_type', 'error', (SELECT count(*) FROM survey_responses WHERE coalesce(regexp_replace(ownership_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') NOT IN ('sole_proprietor', 'partnership', 'limited_company'), true))
  UNION ALL SELECT 'domain', 'education_level', 'error', (SELECT count(*) FROM survey_responses WHERE coalesce(regexp_replace(education_level, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') NOT IN ('certificate', 'diploma', 'bachelors', 'masters', 'phd'), true))
  UNION ALL SELECT 'domain', 'customer_segment', 'error', (SELECT count(*) FROM survey_responses WHERE coalesce(regexp_replace(customer_segment, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') NOT IN ('low_income', 'middle_income', 'high_income'), true))
  UNION ALL SELECT 'domain', 'payment_methods', 'error', (SELECT count(*) FROM survey_responses WHERE coalesce(regexp_replace(payment_methods, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') NOT IN ('cash_only', 'cash_mobile', 'all_methods'), true))
  UNION ALL SELECT 'domain', 'business_registration', 'error', (SELECT count(*) FROM survey_responses WHERE coalesce(regexp_replace(business_registration, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') NOT IN ('registered', 'not_registered'), true))
  UNION ALL SELECT 'duplicates', '*', 'warning', (SELECT count(*) FROM survey_responses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses))
)
