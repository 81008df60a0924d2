-- Sales per district and normalised payment method with the district share.
WITH s AS (SELECT business_id, regexp_replace(lower(regexp_replace(payment_method, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')), '-|[\t\n\x0B\f\r\x{85}\p{Z}]', '_', 'g') AS payment_method, amount FROM (SELECT DISTINCT * FROM sales_records)),
j AS (SELECT district, payment_method, count(*) AS n_sales, coalesce(sum(amount), 0.0) AS amount_sum
      FROM s JOIN business_profiles USING (business_id) GROUP BY 1, 2)
SELECT district, payment_method, n_sales, amount_sum, n_sales::DOUBLE / sum(n_sales) OVER (PARTITION BY district) AS share FROM j
