-- Sum, difference, product and comparisons of every pair of scaled numeric answers.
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
SELECT response_id, 'age' AS left_column, 'years_experience' AS right_column, age + years_experience AS sum, age - years_experience AS difference, age * years_experience AS product, age > years_experience AS greater, age < years_experience AS less FROM p
UNION ALL SELECT response_id, 'age' AS left_column, 'years_location' AS right_column, age + years_location AS sum, age - years_location AS difference, age * years_location AS product, age > years_location AS greater, age < years_location AS less FROM p
UNION ALL SELECT response_id, 'age' AS left_column, 'weekday_hours' AS right_column, age + weekday_hours AS sum, age - weekday_hours AS difference, age * weekday_hours AS product, age > weekday_hours AS greater, age < weekday_hours AS less FROM p
UNION ALL SELECT response_id, 'age' AS left_column, 'weekend_hours' AS right_column, age + weekend_hours AS sum, age - weekend_hours AS difference, age * weekend_hours AS product, age > weekend_hours AS greater, age < weekend_hours AS less FROM p
UNION ALL SELECT response_id, 'age' AS left_column, 'total_inventory' AS right_column, age + total_inventory AS sum, age - total_inventory AS difference, age * total_inventory AS product, age > total_inventory AS greater, age < total_inventory AS less FROM p
UNION ALL SELECT response_id, 'age' AS left_column, 'monthly_purchases' AS right_column, age + monthly_purchases AS sum, age - monthly_purchases AS difference, age * monthly_purchases AS product, age > monthly_purchases AS greater, age < monthly_purchases AS less FROM p
UNION ALL SELECT response_id, 'age' AS left_column, 'daily_sales' AS right_column, age + daily_sales AS sum, age - daily_sales AS difference, age * daily_sales AS product, age > daily_sales AS greater, age < daily_sales AS less FROM p
UNION ALL SELECT response_id, 'age' AS left_column, 'monthly_revenue' AS right_column, age + monthly_revenue AS sum, age - monthly_revenue AS difference, age * monthly_revenue AS product, age > monthly_revenue AS greater, age < monthly_revenue AS less FROM p
UNION ALL SELECT response_id, 'age' AS left_column, 'total_employees' AS right_column, age + total_employees AS sum, age - total_employees AS difference, age * total_employees AS product, age > total_employees AS greater, age < total_employees AS less FROM p
UNION ALL SELECT response_id, 'years_experience' AS left_column, 'years_location' AS right_column, years_experience + years_location AS sum, years_experience - years_location AS difference, years_experience * years_location AS product, years_experience > years_location AS greater, years_experience < years_location AS less FROM p
UNION ALL SELECT response_id, 'weekday_hours' AS left_column, 'years_experience' AS right_column, weekday_hours + years_experience AS sum, weekday_hours - years_experience AS difference, weekday_hours * years_experience AS product, weekday_hours > years_experience AS greater, weekday_hours < years_experience AS less FROM p
UNION ALL SELECT response_id, 'weekend_hours' AS left_column, 'years_experience' AS right_column, weekend_hours + years_experience AS sum, weekend_hours - years_experience AS difference, weekend_hours * years_experience AS product, weekend_hours > years_experience AS greater, weekend_hours < years_experience AS less FROM p
UNION ALL SELECT response_id, 'total_inventory' AS left_column, 'years_experience' AS right_column, total_inventory + years_experience AS sum, total_inventory - years_experience AS difference, total_inventory * years_experience AS product, total_inventory > years_experience AS greater, total_inventory < years_experience AS less FROM p
UNION ALL SELECT response_id, 'monthly_purchases' AS left_column, 'years_experience' AS right_column, monthly_purchases + years_experience AS sum, monthly_purchases - years_experience AS difference, monthly_purchases * years_experience AS product, monthly_purchases > years_experience AS greater, monthly_purchases < years_experience AS less FROM p
UNION ALL SELECT response_id, 'daily_sales' AS left_column, 'years_experience' AS right_column, daily_sales + years_experience AS sum, daily_sales - years_experience AS difference, daily_sales * years_experience AS product, daily_sales > years_experience AS greater, daily_sales < years_experience AS less FROM p
UNION ALL SELECT response_id, 'monthly_revenue' AS left_column, 'years_experience' AS right_column, monthly_revenue + years_experience AS sum, monthly_revenue - years_experience AS difference, monthly_revenue * years_experience AS product, monthly_revenue > years_experience AS greater, monthly_revenue < years_experience AS less FROM p
UNION ALL SELECT response_id, 'total_employees' AS left_column, 'years_experience' AS right_column, total_employees + years_experience AS sum, total_employees - years_experience AS difference, total_employees * years_experience AS product, total_employees > years_experience AS greater, total_employees < years_experience AS less FROM p
UNION ALL SELECT response_id, 'weekday_hours' AS left_column, 'years_location' AS right_column, weekday_hours + years_location AS sum, weekday_hours - years_location AS difference, weekday_hours * years_location AS product, weekday_hours > years_location AS greater, weekday_hours < years_location AS less FROM p
UNION ALL SELECT response_id, 'weekend_hours' AS left_column, 'years_location' AS right_column, weekend_hours + years_location AS sum, weekend_hours - years_location AS difference, weekend_hours * years_location AS product, weekend_hours > years_location AS greater, weekend_hours < years_location AS less FROM p
UNION ALL SELECT response_id, 'total_inventory' AS left_column, 'years_location' AS right_column, total_inventory + years_location AS sum, total_inventory - years_location AS difference, total_inventory * years_location AS product, total_inventory > years_location AS greater, total_inventory < years_location AS less FROM p
UNION ALL SELECT response_id, 'monthly_purchases' AS left_column, 'years_location' AS right_column, monthly_purchases + years_location AS sum, monthly_purchases - years_location AS difference, monthly_purchases * years_location AS product, monthly_purchases > years_location AS greater, monthly_purchases < years_location AS less FROM p
UNION ALL SELECT response_id, 'daily_sales' AS left_column, 'years_location' AS right_column, daily_sales + years_location AS sum, daily_sales - years_location AS difference, daily_sales * years_location AS product, daily_sales > years_location AS greater, daily_sales < years_location AS less FROM p
UNION ALL SELECT response_id, 'monthly_revenue' AS left_column, 'years_location' AS right_column, monthly_revenue + years_location AS sum, monthly_revenue - years_location AS difference, monthly_revenue * years_location AS product, monthly_revenue > years_location AS greater, monthly_revenue < years_location AS less FROM p
UNION ALL SELECT response_id, 'total_employees' AS left_column, 'years_location' AS right_column, total_employees + years_location AS sum, total_employees - years_location AS difference, total_employees * years_location AS product, total_employees > years_location AS greater, total_employees < years_location AS less FROM p
UNION ALL SELECT response_id, 'weekday_hours' AS left_column, 'weekend_hours' AS right_column, weekday_hours + weekend_hours AS sum, weekday_hours - weekend_hours AS difference, weekday_hours * weekend_hours AS product, weekday_hours > weekend_hours AS greater, weekday_hours < weekend_hours AS less FROM p
UNION ALL SELECT response_id, 'total_inventory' AS left_column, 'weekday_hours' AS right_column, total_inventory + weekday_hours AS sum, total_inventory - weekday_hours AS difference, total_inventory * weekday_hours AS product, total_inventory > weekday_hours AS greater, total_inventory < weekday_hours AS less FROM p
UNION ALL SELECT response_id, 'monthly_purchases' AS left_column, 'weekday_hours' AS right_column, monthly_purchases + weekday_hours AS sum, monthly_purchases - weekday_hours AS difference, monthly_purchases * weekday_hours AS product, monthly_purchases > weekday_hours AS greater, monthly_purchases < weekday_hours AS less FROM p
UNION ALL SELECT response_id, 'daily_sales' AS left_column, 'weekday_hours' AS right_column, daily_sales + weekday_hours AS sum, daily_sales - weekday_hours AS difference, daily_sales * weekday_hours AS product, daily_sales > weekday_hours AS greater, daily_sales < weekday_hours AS less FROM p
UNION ALL SELECT response_id, 'monthly_revenue' AS left_column, 'weekday_hours' AS right_column, monthly_revenue + weekday_hours AS sum, monthly_revenue - weekday_hours AS difference, monthly_revenue * weekday_hours AS product, monthly_revenue > weekday_hours AS greater, monthly_revenue < weekday_hours AS less FROM p
UNION ALL SELECT response_id, 'total_employees' AS left_column, 'weekday_hours' AS right_column, total_employees + weekday_hours AS sum, total_employees - weekday_hours AS difference, total_employees * weekday_hours AS product, total_employees > weekday_hours AS greater, total_employees < weekday_hours AS less FROM p
UNION ALL SELECT response_id, 'total_inventory' AS left_column, 'weekend_hours' AS right_column, total_inventory + weekend_hours AS sum, total_inventory - weekend_hours AS difference, total_inventory * weekend_hours AS product, total_inventory > weekend_hours AS greater, total_inventory < weekend_hours AS less FROM p
UNION ALL SELECT response_id, 'monthly_purchases' AS left_column, 'weekend_hours' AS right_column, monthly_purchases + weekend_hours AS sum, monthly_purchases - weekend_hours AS difference, monthly_purchases * weekend_hours AS product, monthly_purchases > weekend_hours AS greater, monthly_purchases < weekend_hours AS less FROM p
UNION ALL SELECT response_id, 'daily_sales' AS left_column, 'weekend_hours' AS right_column, daily_sales + weekend_hours AS sum, daily_sales - weekend_hours AS difference, daily_sales * weekend_hours AS product, daily_sales > weekend_hours AS greater, daily_sales < weekend_hours AS less FROM p
UNION ALL SELECT response_id, 'monthly_revenue' AS left_column, 'weekend_hours' AS right_column, monthly_revenue + weekend_hours AS sum, monthly_revenue - weekend_hours AS difference, monthly_revenue * weekend_hours AS product, monthly_revenue > weekend_hours AS greater, monthly_revenue < weekend_hours AS less FROM p
UNION ALL SELECT response_id, 'total_employees' AS left_column, 'weekend_hours' AS right_column, total_employees + weekend_hours AS sum, total_employees - weekend_hours AS difference, total_employees * weekend_hours AS product, total_employees > weekend_hours AS greater, total_employees < weekend_hours AS less FROM p
UNION ALL SELECT response_id, 'monthly_purchases' AS left_column, 'total_inventory' AS right_column, monthly_purchases + total_inventory AS sum, monthly_purchases - total_inventory AS difference, monthly_purchases * total_inventory AS product, monthly_purchases > total_inventory AS greater, monthly_purchases < total_inventory AS less FROM p
UNION ALL SELECT response_id, 'daily_sales' AS left_column, 'total_inventory' AS right_column, daily_sales + total_inventory AS sum, daily_sales - total_inventory AS difference, daily_sales * total_inventory AS product, daily_sales > total_inventory AS greater, daily_sales < total_inventory AS less FROM p
UNION ALL SELECT response_id, 'monthly_revenue' AS left_column, 'total_inventory' AS right_column, monthly_revenue + total_inventory AS sum, monthly_revenue - total_inventory AS difference, monthly_revenue * total_inventory AS product, monthly_revenue > total_inventory AS greater, monthly_revenue < total_inventory AS less FROM p
UNION ALL SELECT response_id, 'total_employees' AS left_column, 'total_inventory' AS right_column, total_employees + total_inventory AS sum, total_employees - total_inventory AS difference, total_employees * total_inventory AS product, total_employees > total_inventory AS greater, total_employees < total_inventory AS less FROM p
UNION ALL SELECT response_id, 'daily_sales' AS left_column, 'monthly_purchases' AS right_column, daily_sales + monthly_purchases AS sum, daily_sales - monthly_purchases AS difference, daily_sales * monthly_purchases AS product, daily_sales > monthly_purchases AS greater, daily_sales < monthly_purchases AS less FROM p
UNION ALL SELECT response_id, 'monthly_purchases' AS left_column, 'monthly_revenue' AS right_column, monthly_purchases + monthly_revenue AS sum, monthly_purchases - monthly_revenue AS difference, monthly_purchases * monthly_revenue AS product, monthly_purchases > monthly_revenue AS greater, monthly_purchases < monthly_revenue AS less FROM p
UNION ALL SELECT response_id, 'monthly_purchases' AS left_column, 'total_employees' AS right_column, monthly_purchases + total_employees AS sum, monthly_purchases - total_employees AS difference, monthly_purchases * total_employees AS product, monthly_purchases > total_employees AS greater, monthly_purchases < total_employees AS less FROM p
UNION ALL SELECT response_id, 'daily_sales' AS left_column, 'monthly_revenue' AS right_column, daily_sales + monthly_revenue AS sum, daily_sales - monthly_revenue AS difference, daily_sales * monthly_revenue AS product, daily_sales > monthly_revenue AS greater, daily_sales < monthly_revenue AS less FROM p
UNION ALL SELECT response_id, 'daily_sales' AS left_column, 'total_employees' AS right_column, daily_sales + total_employees AS sum, daily_sales - total_employees AS difference, daily_sales * total_employees AS product, daily_sales > total_employees AS greater, daily_sales < total_employees AS less FROM p
UNION ALL SELECT response_id, 'monthly_revenue' AS left_column, 'total_employees' AS right_column, monthly_revenue + total_employees AS sum, monthly_revenue - total_employees AS difference, monthly_revenue * total_employees AS product, monthly_revenue > total_employees AS greater, monthly_revenue < total_employees AS less FROM p
