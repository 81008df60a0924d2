-- Distinct responses failing a range or domain rule, with the failed columns in questionnaire order.
SELECT response_id, failed_columns FROM (
  SELECT response_id, list_filter([
    CASE WHEN age IS NOT NULL AND (age < 18 OR age > 100) THEN 'age' END,
    CASE WHEN years_experience IS NOT NULL AND (years_experience < 0 OR years_experience > 50) THEN 'years_experience' END,
    CASE WHEN years_location IS NOT NULL AND (years_location < 0 OR years_location > 50) THEN 'years_location' END,
    CASE WHEN weekday_hours IS NOT NULL AND (weekday_hours < 0 OR weekday_hours > 24) THEN 'weekday_hours' END,
    CASE WHEN weekend_hours IS NOT NULL AND (weekend_hours < 0 OR weekend_hours > 24) THEN 'weekend_hours' END,
    CASE WHEN total_inventory IS NOT NULL AND (total_inventory < 0 OR total_inventory > 1000000) THEN 'total_inventory' END,
    CASE WHEN monthly_purchases IS NOT NULL AND (monthly_purchases < 0 OR monthly_purchases > 1000000) THEN 'monthly_purchases' END,
    CASE WHEN daily_sales IS NOT NULL AND (daily_sales < 0 OR daily_sales > 100000) THEN 'daily_sales' END,
    CASE WHEN monthly_revenue IS NOT NULL AND (monthly_revenue < 0 OR monthly_revenue > 1000000) THEN 'monthly_revenue' END,
    CASE WHEN total_employees IS NOT NULL AND (total_employees < 0 OR total_employees > 1000) THEN 'total_employees' END,
    CASE WHEN coalesce(regexp_replace(business_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') NOT IN ('retail', 'service', 'wholesale'), true) THEN 'business_type' END,
    CASE WHEN coalesce(regexp_replace(location_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') NOT IN ('mall', 'street', 'standalone', 'market'), true) THEN 'location_type' END,
    CASE WHEN coalesce(regexp_replace(ownership_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') NOT IN ('sole_proprietor', 'partnership', 'limited_company'), true) THEN 'ownership_type' END,
    CASE WHEN coalesce(regexp_replace(education_level, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') NOT IN ('certificate', 'diploma', 'bachelors', 'masters', 'phd'), true) THEN 'education_level' END,
    CASE WHEN coalesce(regexp_replace(customer_segment, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') NOT IN ('low_income', 'middle_income', 'high_income'), true) THEN 'customer_segment' END,
    CASE WHEN coalesce(regexp_replace(payment_methods, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') NOT IN ('cash_only', 'cash_mobile', 'all_methods'), true) THEN 'payment_methods' END,
    CASE WHEN coalesce(regexp_replace(business_registration, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') NOT IN ('registered', 'not_registered'), true) THEN 'business_registration' END
  ], lambda x: x IS NOT NULL) AS failed_columns
  FROM (SELECT DISTINCT * FROM survey_responses)
) WHERE len(failed_columns) > 0
