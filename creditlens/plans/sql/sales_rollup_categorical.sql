-- Sales count, credit share, distinct categories and top payment method per profile.
WITH s AS (SELECT DISTINCT * FROM sales_records),
pm AS (SELECT business_id, regexp_replace(lower(regexp_replace(payment_method, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')), '-|[\t\n\x0B\f\r\x{85}\p{Z}]', '_', 'g') AS pm, count(*) AS c FROM s GROUP BY 1, 2),
top AS (SELECT business_id, arg_min(pm, (-c, pm)) AS top_payment FROM pm WHERE pm IS NOT NULL GROUP BY 1),
r AS (SELECT business_id, count(*) AS n_sales, avg(on_credit::INTEGER::DOUBLE) AS credit_share,
      count(DISTINCT product_category) AS n_categories FROM s GROUP BY 1)
SELECT p.business_id, coalesce(n_sales, 0) AS n_sales, credit_share, coalesce(n_categories, 0) AS n_categories, top_payment
FROM business_profiles p LEFT JOIN r USING (business_id) LEFT JOIN top USING (business_id)
