-- Every scored business with its latest response and its sales, as they had arrived at scored_at.
WITH s AS (SELECT DISTINCT * FROM score_log WHERE actual IS NOT NULL),
r AS (
  SELECT s.score_id, d.* EXCLUDE (business_id),
         row_number() OVER (PARTITION BY s.score_id ORDER BY d.submitted_at DESC, d.received_at DESC, d.response_id DESC) AS rn
  FROM s JOIN (SELECT DISTINCT * FROM survey_responses) d ON d.business_id = s.business_id AND d.received_at <= s.scored_at
),
v AS (
  SELECT s.score_id, count(*) AS n_sales, sum(d.amount) AS amount_sum, max(d.sold_at) AS last_sold_at
  FROM s JOIN (SELECT DISTINCT * FROM sales_records) d ON d.business_id = s.business_id AND d.recorded_at <= s.scored_at
  GROUP BY s.score_id
)
SELECT s.score_id, s.business_id, s.scored_at, s.actual, r.response_id, r.submitted_at, age, years_experience, years_location, weekday_hours, weekend_hours, total_inventory, monthly_purchases, daily_sales, monthly_revenue, total_employees, business_type, location_type, ownership_type, education_level, customer_segment, payment_methods, business_registration,
       coalesce(v.n_sales, 0) AS n_sales, coalesce(v.amount_sum, 0) AS amount_sum, v.last_sold_at
FROM s LEFT JOIN r ON r.score_id = s.score_id AND r.rn = 1 LEFT JOIN v ON v.score_id = s.score_id
