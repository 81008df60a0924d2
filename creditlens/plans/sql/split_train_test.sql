-- Stratified 80/20 split: per class, the rows with the smallest seeded hash are test,
-- class quotas by largest remainder of 0.2 x class size (ties to label 0).
WITH l AS (
  SELECT DISTINCT response_id, CAST(CASE WHEN daily_sales >= 5000 THEN 1 ELSE 0 END AS INTEGER) AS qualified_status
  FROM survey_responses
),
c AS (SELECT qualified_status, count(*) AS n, 0.2 * count(*) AS e, floor(0.2 * count(*) + 1e-12) AS f FROM l GROUP BY 1),
q AS (
  SELECT qualified_status,
         f + CASE WHEN row_number() OVER (ORDER BY e - f DESC, qualified_status)
                      <= (SELECT ceil(0.2 * sum(n) - 1e-9) - sum(f) FROM c) THEN 1 ELSE 0 END AS quota
  FROM c
),
r AS (
  SELECT response_id, qualified_status,
         row_number() OVER (PARTITION BY qualified_status
                            ORDER BY ('0x' || substr(md5('42:' || response_id::VARCHAR), 1, 15))::BIGINT, response_id) - 1 AS rk
  FROM l
)
SELECT response_id, r.qualified_status, CASE WHEN rk < quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN q USING (qualified_status)
