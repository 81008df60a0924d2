-- Pearson r over pairwise-complete distinct responses, every ordered pair.
WITH d AS (SELECT DISTINCT * FROM survey_responses),
long AS (
  SELECT response_id, column_name, value::DOUBLE AS value FROM d
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (age, years_experience, years_location, weekday_hours,
           weekend_hours, total_inventory, monthly_purchases, daily_sales, monthly_revenue, total_employees))
),
pairs AS (
  SELECT a.column_name AS column_a, b.column_name AS column_b,
         regr_count(a.value, b.value) AS n, regr_sxx(a.value, b.value) AS sxx,
         regr_syy(a.value, b.value) AS syy, regr_sxy(a.value, b.value) AS sxy
  FROM long a JOIN long b USING (response_id)
  GROUP BY 1, 2
)
SELECT column_a, column_b, CAST(n AS BIGINT) AS n_pairs,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN
            CASE WHEN column_a = column_b THEN 1.0 ELSE sxy / sqrt(sxx * syy) END END AS r
FROM pairs
