-- Per sale date: all sales, the top seller (ties to the smaller id) and its share.
WITH c AS (SELECT sold_at::DATE AS sale_date, business_id, count(*) AS n FROM (SELECT DISTINCT * FROM sales_records) GROUP BY 1, 2)
SELECT sale_date, CAST(sum(n) AS BIGINT) AS n_sales, arg_min(business_id, (-n, business_id)) AS top_business_id, max(n) AS top_n,
       max(n)::DOUBLE / sum(n) AS top_share
FROM c GROUP BY 1
