-- Numeric answers of distinct responses outside their inclusive ranges (nulls pass).
WITH d AS (SELECT DISTINCT * FROM survey_responses),
long AS (
  SELECT response_id, column_name, value FROM d
  UNPIVOT (value FOR column_name IN (age, years_experience, years_location, weekday_hours, weekend_hours,
           total_inventory, monthly_purchases, daily_sales, monthly_revenue, total_employees))
),
bounds(column_name, lo, hi) AS (VALUES
  ('age', 18, 100), ('years_experience', 0, 50), ('years_location', 0, 50), ('weekday_hours', 0, 24),
  ('weekend_hours', 0, 24), ('total_inventory', 0, 1000000), ('monthly_purchases', 0, 1000000),
  ('daily_sales', 0, 100000), ('monthly_revenue', 0, 1000000), ('total_employees', 0, 1000))
SELECT response_id, long.column_name, value
FROM long JOIN bounds USING (column_name)
WHERE value IS NOT NULL AND (value < lo OR value > hi)
