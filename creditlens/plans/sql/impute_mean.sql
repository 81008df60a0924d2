-- Numeric nulls replaced by the column mean over distinct rows.
WITH d AS (SELECT DISTINCT * FROM survey_responses),
m AS (SELECT avg(age) AS age, avg(years_experience) AS years_experience, avg(years_location) AS years_location, avg(weekday_hours) AS weekday_hours, avg(weekend_hours) AS weekend_hours, avg(total_inventory) AS total_inventory, avg(monthly_purchases) AS monthly_purchases, avg(daily_sales) AS daily_sales, avg(monthly_revenue) AS monthly_revenue, avg(total_employees) AS total_employees FROM d)
SELECT response_id, coalesce(d.age::DOUBLE, m.age) AS age, coalesce(d.years_experience::DOUBLE, m.years_experience) AS years_experience, coalesce(d.years_location::DOUBLE, m.years_location) AS years_location, coalesce(d.weekday_hours::DOUBLE, m.weekday_hours) AS weekday_hours, coalesce(d.weekend_hours::DOUBLE, m.weekend_hours) AS weekend_hours, coalesce(d.total_inventory::DOUBLE, m.total_inventory) AS total_inventory, coalesce(d.monthly_purchases::DOUBLE, m.monthly_purchases) AS monthly_purchases, coalesce(d.daily_sales::DOUBLE, m.daily_sales) AS daily_sales, coalesce(d.monthly_revenue::DOUBLE, m.monthly_revenue) AS monthly_revenue, coalesce(d.total_employees::DOUBLE, m.total_employees) AS total_employees
FROM d, m
