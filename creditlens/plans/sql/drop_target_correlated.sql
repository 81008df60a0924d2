-- Pearson r of each preprocessed feature with the label; dropped when |r| > 0.95.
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
,
r AS (
  SELECT feature, r FROM (SELECT CASE WHEN regr_sxx(qualified_status, age) > 0 AND regr_syy(qualified_status, age) > 0 THEN regr_sxy(qualified_status, age) / sqrt(regr_sxx(qualified_status, age) * regr_syy(qualified_status, age)) END AS age, CASE WHEN regr_sxx(qualified_status, years_experience) > 0 AND regr_syy(qualified_status, years_experience) > 0 THEN regr_sxy(qualified_status, years_experience) / sqrt(regr_sxx(qualified_status, years_experience) * regr_syy(qualified_status, years_experience)) END AS years_experience, CASE WHEN regr_sxx(qualified_status, years_location) > 0 AND regr_syy(qualified_status, years_location) > 0 THEN regr_sxy(qualified_status, years_location) / sqrt(regr_sxx(qualified_status, years_location) * regr_syy(qualified_status, years_location)) END AS years_location, CASE WHEN regr_sxx(qualified_status, weekday_hours) > 0 AND regr_syy(qualified_status, weekday_hours) > 0 THEN regr_sxy(qualified_status, weekday_hours) / sqrt(regr_sxx(qualified_status, weekday_hours) * regr_syy(qualified_status, weekday_hours)) END AS weekday_hours, CASE WHEN regr_sxx(qualified_status, weekend_hours) > 0 AND regr_syy(qualified_status, weekend_hours) > 0 THEN regr_sxy(qualified_status, weekend_hours) / sqrt(regr_sxx(qualified_status, weekend_hours) * regr_syy(qualified_status, weekend_hours)) END AS weekend_hours, CASE WHEN regr_sxx(qualified_status, total_inventory) > 0 AND regr_syy(qualified_status, total_inventory) > 0 THEN regr_sxy(qualified_status, total_inventory) / sqrt(regr_sxx(qualified_status, total_inventory) * regr_syy(qualified_status, total_inventory)) END AS total_inventory, CASE WHEN regr_sxx(qualified_status, monthly_purchases) > 0 AND regr_syy(qualified_status, monthly_purchases) > 0 THEN regr_sxy(qualified_status, monthly_purchases) / sqrt(regr_sxx(qualified_status, monthly_purchases) * regr_syy(qualified_status, monthly_purchases)) END AS monthly_purchases, CASE WHEN regr_sxx(qualified_status, daily_sales) > 0 AND regr_syy(qualified_status, daily_sales) > 0 THEN regr_sxy(qualified_status, daily_sales) / sqrt(regr_sxx(qualified_status, daily_sales) * regr_syy(qualified_status, daily_sales)) END AS daily_sales, CASE WHEN regr_sxx(qualified_status, monthly_revenue) > 0 AND regr_syy(qualified_status, monthly_revenue) > 0 THEN regr_sxy(qualified_status, monthly_revenue) / sqrt(regr_sxx(qualified_status, monthly_revenue) * regr_syy(qualified_status, monthly_revenue)) END AS monthly_revenue, CASE WHEN regr_sxx(qualified_status, total_employees) > 0 AND regr_syy(qualified_status, total_employees) > 0 THEN regr_sxy(qualified_status, total_employees) / sqrt(regr_sxx(qualified_status, total_employees) * regr_syy(qualified_status, total_employees)) END AS total_employees, CASE WHEN regr_sxx(qualified_status, business_type) > 0 AND regr_syy(qualified_status, business_type) > 0 THEN regr_sxy(qualified_status, business_type) / sqrt(regr_sxx(qualified_status, business_type) * regr_syy(qualified_status, business_type)) END AS business_type, CASE WHEN regr_sxx(qualified_status, location_type) > 0 AND regr_syy(qualified_status, location_type) > 0 THEN regr_sxy(qualified_status, location_type) / sqrt(regr_sxx(qualified_status, location_type) * regr_syy(qualified_status, location_type)) END AS location_type, CASE WHEN regr_sxx(qualified_status, ownership_type) > 0 AND regr_syy(qualified_status, ownership_type) > 0 THEN regr_sxy(qualified_status, ownership_type) / sqrt(regr_sxx(qualified_status, ownership_type) * regr_syy(qualified_status, ownership_type)) END AS ownership_type, CASE WHEN regr_sxx(qualified_status, education_level) > 0 AND regr_syy(qualified_status, education_level) > 0 THEN regr_sxy(qualified_status, education_level) / sqrt(regr_sxx(qualified_status, education_level) * regr_syy(qualified_status, education_level)) END AS education_level, CASE WHEN regr_sxx(qualified_status, customer_segment) > 0 AND regr_syy(qualified_status, customer_segment) > 0 THEN regr_sxy(qualified_status, customer_segment) / sqrt(regr_sxx(qualified_status, customer_segment) * regr_syy(qualified_status, customer_segment)) END AS customer_segment, CASE WHEN regr_sxx(qualified_status, payment_methods) > 0 AND regr_syy(qualified_status, payment_methods) > 0 THEN regr_sxy(qualified_status, payment_methods) / sqrt(regr_sxx(qualified_status, payment_methods) * regr_syy(qualified_status, payment_methods)) END AS payment_methods, CASE WHEN regr_sxx(qualified_status, business_registration) > 0 AND regr_syy(qualified_status, business_registration) > 0 THEN regr_sxy(qualified_status, business_registration) / sqrt(regr_sxx(qualified_status, business_registration) * regr_syy(qualified_status, business_registration)) END AS business_registration FROM p)
  UNPIVOT INCLUDE NULLS (r FOR feature IN (age, years_experience, years_location, weekday_hours, weekend_hours, total_inventory, monthly_purchases, daily_sales, monthly_revenue, total_employees, business_type, location_type, ownership_type, education_level, customer_segment, payment_methods, business_registration))
)
SELECT feature, r, NOT coalesce(abs(r) > 0.95, false) AS kept FROM r
