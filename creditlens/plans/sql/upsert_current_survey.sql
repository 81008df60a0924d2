-- Latest response per business (submitted_at, then received_at, then response_id) with the
-- number of distinct responses of the business.
WITH d AS (SELECT DISTINCT * FROM survey_responses WHERE business_id IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY submitted_at DESC, received_at DESC, response_id DESC) AS rn,
         count(*) OVER (PARTITION BY business_id) AS n_responses
  FROM d
)
SELECT business_id, response_id, submitted_at, n_responses, age, years_experience, years_location, weekday_hours, weekend_hours, total_inventory, monthly_purchases, daily_sales, monthly_revenue, total_employees, business_type, location_type, ownership_type, education_level, customer_segment, payment_methods, business_registration
FROM r WHERE rn = 1
