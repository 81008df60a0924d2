-- Amount mean, sum, sample sd, max and min per business profile.
WITH s AS (SELECT DISTINCT * FROM sales_records),
r AS (SELECT business_id, avg(amount) AS amount_mean, sum(amount) AS amount_sum, stddev_samp(amount) AS amount_sd,
      max(amount) AS amount_max, min(amount) AS amount_min FROM s GROUP BY 1)
SELECT p.business_id, amount_mean, coalesce(amount_sum, 0.0) AS amount_sum, amount_sd, amount_max, amount_min
FROM business_profiles p LEFT JOIN r USING (business_id)
