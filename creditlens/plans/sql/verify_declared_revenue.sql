-- Declared monthly revenue of each business's current response beside its sales of that calendar month.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY submitted_at DESC, received_at DESC, response_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM survey_responses WHERE business_id IS NOT NULL)
),
s AS (
  SELECT business_id, date_trunc('month', sold_at)::date AS month, count(*) AS n, sum(amount) AS total
  FROM (SELECT DISTINCT * FROM sales_records) GROUP BY ALL
)
SELECT r.business_id, response_id, date_trunc('month', submitted_at)::date AS month, monthly_revenue AS declared_revenue,
       coalesce(n, 0) AS n_sales, coalesce(total, 0.0) AS recorded_revenue,
       CASE WHEN monthly_revenue > 0 THEN coalesce(total, 0.0) / monthly_revenue END AS recorded_share
FROM r LEFT JOIN s ON s.business_id = r.business_id AND s.month = date_trunc('month', submitted_at)::date
WHERE rn = 1
