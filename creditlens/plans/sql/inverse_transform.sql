-- Preprocessed rows turned back: z * sd + mean and codes to text.
WITH d AS (SELECT DISTINCT * FROM survey_responses),
s AS (SELECT avg(age) AS m_age, sqrt(var_pop(age) * count(age) / count(*)) AS sd_age, avg(years_experience) AS m_years_experience, sqrt(var_pop(years_experience) * count(years_experience) / count(*)) AS sd_years_experience, avg(years_location) AS m_years_location, sqrt(var_pop(years_location) * count(years_location) / count(*)) AS sd_years_location, avg(weekday_hours) AS m_weekday_hours, sqrt(var_pop(weekday_hours) * count(weekday_hours) / count(*)) AS sd_weekday_hours, avg(weekend_hours) AS m_weekend_hours, sqrt(var_pop(weekend_hours) * count(weekend_hours) / count(*)) AS sd_weekend_hours, avg(total_inventory) AS m_total_inventory, sqrt(var_pop(total_inventory) * count(total_inventory) / count(*)) AS sd_total_inventory, avg(monthly_purchases) AS m_monthly_purchases, sqrt(var_pop(monthly_purchases) * count(monthly_purchases) / count(*)) AS sd_monthly_purchases, avg(daily_sales) AS m_daily_sales, sqrt(var_pop(daily_sales) * count(daily_sales) / count(*)) AS sd_daily_sales, avg(monthly_revenue) AS m_monthly_revenue, sqrt(var_pop(monthly_revenue) * count(monthly_revenue) / count(*)) AS sd_monthly_revenue, avg(total_employees) AS m_total_employees, sqrt(var_pop(total_employees) * count(total_employees) / count(*)) AS sd_total_employees FROM d),
v_business_type AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT coalesce(regexp_replace(business_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing') AS v FROM d)),
v_location_type AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT coalesce(regexp_replace(location_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing') AS v FROM d)),
v_ownership_type AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT coalesce(regexp_replace(ownership_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing') AS v FROM d)),
v_education_level AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT coalesce(regexp_replace(education_level, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing') AS v FROM d)),
v_customer_segment AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT coalesce(regexp_replace(customer_segment, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing') AS v FROM d)),
v_payment_methods AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT coalesce(regexp_replace(payment_methods, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing') AS v FROM d)),
v_business_registration AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT coalesce(regexp_replace(business_registration, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing') AS v FROM d)),
p AS (
  SELECT response_id, CASE WHEN s.sd_age = 0 THEN 0.0 ELSE (coalesce(d.age::DOUBLE, s.m_age) - s.m_age) / s.sd_age END AS age, CASE WHEN s.sd_years_experience = 0 THEN 0.0 ELSE (coalesce(d.years_experience::DOUBLE, s.m_years_experience) - s.m_years_experience) / s.sd_years_experience END AS years_experience, CASE WHEN s.sd_years_location = 0 THEN 0.0 ELSE (coalesce(d.years_location::DOUBLE, s.m_years_location) - s.m_years_location) / s.sd_years_location END AS years_location, CASE WHEN s.sd_weekday_hours = 0 THEN 0.0 ELSE (coalesce(d.weekday_hours::DOUBLE, s.m_weekday_hours) - s.m_weekday_hours) / s.sd_weekday_hours END AS weekday_hours, CASE WHEN s.sd_weekend_hours = 0 THEN 0.0 ELSE (coalesce(d.weekend_hours::DOUBLE, s.m_weekend_hours) - s.m_weekend_hours) / s.sd_weekend_hours END AS weekend_hours, CASE WHEN s.sd_total_inventory = 0 THEN 0.0 ELSE (coalesce(d.total_inventory::DOUBLE, s.m_total_inventory) - s.m_total_inventory) / s.sd_total_inventory END AS total_inventory, CASE WHEN s.sd_monthly_purchases = 0 THEN 0.0 ELSE (coalesce(d.monthly_purchases::DOUBLE, s.m_monthly_purchases) - s.m_monthly_purchases) / s.sd_monthly_purchases END AS monthly_purchases, CASE WHEN s.sd_daily_sales = 0 THEN 0.0 ELSE (coalesce(d.daily_sales::DOUBLE, s.m_daily_sales) - s.m_daily_sales) / s.sd_daily_sales END AS daily_sales, CASE WHEN s.sd_monthly_revenue = 0 THEN 0.0 ELSE (coalesce(d.monthly_revenue::DOUBLE, s.m_monthly_revenue) - s.m_monthly_revenue) / s.sd_monthly_revenue END AS monthly_revenue, CASE WHEN s.sd_total_employees = 0 THEN 0.0 ELSE (coalesce(d.total_employees::DOUBLE, s.m_total_employees) - s.m_total_employees) / s.sd_total_employees END AS total_employees,
  (SELECT code FROM v_business_type WHERE v = coalesce(regexp_replace(d.business_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing')) AS business_type, (SELECT code FROM v_location_type WHERE v = coalesce(regexp_replace(d.location_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing')) AS location_type, (SELECT code FROM v_ownership_type WHERE v = coalesce(regexp_replace(d.ownership_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing')) AS ownership_type, (SELECT code FROM v_education_level WHERE v = coalesce(regexp_replace(d.education_level, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing')) AS education_level, (SELECT code FROM v_customer_segment WHERE v = coalesce(regexp_replace(d.customer_segment, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing')) AS customer_segment, (SELECT code FROM v_payment_methods WHERE v = coalesce(regexp_replace(d.payment_methods, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing')) AS payment_methods, (SELECT code FROM v_business_registration WHERE v = coalesce(regexp_replace(d.business_registration, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'missing')) AS business_registration,
  CAST(CASE WHEN d.daily_sales >= 5000 THEN 1 ELSE 0 END AS INTEGER) AS qualified_status
  FROM d, s
)
SELECT response_id, age * s.sd_age + s.m_age AS age, years_experience * s.sd_years_experience + s.m_years_experience AS years_experience, years_location * s.sd_years_location + s.m_years_location AS years_location, weekday_hours * s.sd_weekday_hours + s.m_weekday_hours AS weekday_hours, weekend_hours * s.sd_weekend_hours + s.m_weekend_hours AS weekend_hours, total_inventory * s.sd_total_inventory + s.m_total_inventory AS total_inventory, monthly_purchases * s.sd_monthly_purchases + s.m_monthly_purchases AS monthly_purchases, daily_sales * s.sd_daily_sales + s.m_daily_sales AS daily_sales, monthly_revenue * s.sd_monthly_revenue + s.m_monthly_revenue AS monthly_revenue, total_employees * s.sd_total_employees + s.m_total_employees AS total_employees, (SELECT v FROM v_business_type WHERE code = p.business_type) AS business_type, (SELECT v FROM v_location_type WHERE code = p.location_type) AS location_type, (SELECT v FROM v_ownership_type WHERE code = p.ownership_type) AS ownership_type, (SELECT v FROM v_education_level WHERE code = p.education_level) AS education_level, (SELECT v FROM v_customer_segment WHERE code = p.customer_segment) AS customer_segment, (SELECT v FROM v_payment_methods WHERE code = p.payment_methods) AS payment_methods, (SELECT v FROM v_business_registration WHERE code = p.business_registration) AS business_registration
FROM p, s
