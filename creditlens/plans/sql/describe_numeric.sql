-- Count, mean, sample sd, min, interpolated quartiles and max per numeric answer.
WITH d AS (SELECT DISTINCT * FROM survey_responses),
long AS (
  SELECT column_name, value::DOUBLE AS value FROM d
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (age, years_experience, years_location, weekday_hours, weekend_hours,
           total_inventory, monthly_purchases, daily_sales, monthly_revenue, total_employees))
)
SELECT column_name, count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS sd, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long GROUP BY column_name
