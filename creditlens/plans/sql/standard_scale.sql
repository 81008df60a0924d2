-- z-scores with the population sd over non-null values; nulls stay null.
WITH d AS (SELECT DISTINCT * FROM survey_responses),
s AS (SELECT avg(age) AS m_age, stddev_pop(age) AS sd_age, avg(years_experience) AS m_years_experience, stddev_pop(years_experience) AS sd_years_experience, avg(years_location) AS m_years_location, stddev_pop(years_location) AS sd_years_location, avg(weekday_hours) AS m_weekday_hours, stddev_pop(weekday_hours) AS sd_weekday_hours, avg(weekend_hours) AS m_weekend_hours, stddev_pop(weekend_hours) AS sd_weekend_hours, avg(total_inventory) AS m_total_inventory, stddev_pop(total_inventory) AS sd_total_inventory, avg(monthly_purchases) AS m_monthly_purchases, stddev_pop(monthly_purchases) AS sd_monthly_purchases, avg(daily_sales) AS m_daily_sales, stddev_pop(daily_sales) AS sd_daily_sales, avg(monthly_revenue) AS m_monthly_revenue, stddev_pop(monthly_revenue) AS sd_monthly_revenue, avg(total_employees) AS m_total_employees, stddev_pop(total_employees) AS sd_total_employees FROM d)
SELECT response_id, CASE WHEN d.age IS NULL THEN NULL WHEN s.sd_age = 0 THEN 0.0 ELSE (d.age - s.m_age) / s.sd_age END AS age, CASE WHEN d.years_experience IS NULL THEN NULL WHEN s.sd_years_experience = 0 THEN 0.0 ELSE (d.years_experience - s.m_years_experience) / s.sd_years_experience END AS years_experience, CASE WHEN d.years_location IS NULL THEN NULL WHEN s.sd_years_location = 0 THEN 0.0 ELSE (d.years_location - s.m_years_location) / s.sd_years_location END AS years_location, CASE WHEN d.weekday_hours IS NULL THEN NULL WHEN s.sd_weekday_hours = 0 THEN 0.0 ELSE (d.weekday_hours - s.m_weekday_hours) / s.sd_weekday_hours END AS weekday_hours, CASE WHEN d.weekend_hours IS NULL THEN NULL WHEN s.sd_weekend_hours = 0 THEN 0.0 ELSE (d.weekend_hours - s.m_weekend_hours) / s.sd_weekend_hours END AS weekend_hours, CASE WHEN d.total_inventory IS NULL THEN NULL WHEN s.sd_total_inventory = 0 THEN 0.0 ELSE (d.total_inventory - s.m_total_inventory) / s.sd_total_inventory END AS total_inventory, CASE WHEN d.monthly_purchases IS NULL THEN NULL WHEN s.sd_monthly_purchases = 0 THEN 0.0 ELSE (d.monthly_purchases - s.m_monthly_purchases) / s.sd_monthly_purchases END AS monthly_purchases, CASE WHEN d.daily_sales IS NULL THEN NULL WHEN s.sd_daily_sales = 0 THEN 0.0 ELSE (d.daily_sales - s.m_daily_sales) / s.sd_daily_sales END AS daily_sales, CASE WHEN d.monthly_revenue IS NULL THEN NULL WHEN s.sd_monthly_revenue = 0 THEN 0.0 ELSE (d.monthly_revenue - s.m_monthly_revenue) / s.sd_monthly_revenue END AS monthly_revenue, CASE WHEN d.total_employees IS NULL THEN NULL WHEN s.sd_total_employees = 0 THEN 0.0 ELSE (d.total_employees - s.m_total_employees) / s.sd_total_employees END AS total_employees
FROM d, s
