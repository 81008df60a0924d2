-- How surely each answer alone tells both labels apart: area under the ROC curve from ranks.
WITH responses AS (
  SELECT DISTINCT * FROM survey_responses
), labelled AS (
  SELECT *, CASE WHEN daily_sales >= 5000 THEN 1 ELSE 0 END AS label FROM responses
), answers AS (
  SELECT 'age' AS feature, label, age::DOUBLE AS number, NULL::VARCHAR AS text FROM labelled
  UNION ALL SELECT 'years_experience' AS feature, label, years_experience::DOUBLE AS number, NULL::VARCHAR AS text FROM labelled
  UNION ALL SELECT 'years_location' AS feature, label, years_location::DOUBLE AS number, NULL::VARCHAR AS text FROM labelled
  UNION ALL SELECT 'weekday_hours' AS feature, label, weekday_hours::DOUBLE AS number, NULL::VARCHAR AS text FROM labelled
  UNION ALL SELECT 'weekend_hours' AS feature, label, weekend_hours::DOUBLE AS number, NULL::VARCHAR AS text FROM labelled
  UNION ALL SELECT 'total_inventory' AS feature, label, total_inventory::DOUBLE AS number, NULL::VARCHAR AS text FROM labelled
  UNION ALL SELECT 'monthly_purchases' AS feature, label, monthly_purchases::DOUBLE AS number, NULL::VARCHAR AS text FROM labelled
  UNION ALL SELECT 'daily_sales' AS feature, label, daily_sales::DOUBLE AS number, NULL::VARCHAR AS text FROM labelled
  UNION ALL SELECT 'monthly_revenue' AS feature, label, monthly_revenue::DOUBLE AS number, NULL::VARCHAR AS text FROM labelled
  UNION ALL SELECT 'total_employees' AS feature, label, total_employees::DOUBLE AS number, NULL::VARCHAR AS text FROM labelled
  UNION ALL SELECT 'business_type', label, NULL, lower(regexp_replace(business_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) FROM labelled
  UNION ALL SELECT 'location_type', label, NULL, lower(regexp_replace(location_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) FROM labelled
  UNION ALL SELECT 'ownership_type', label, NULL, lower(regexp_replace(ownership_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) FROM labelled
  UNION ALL SELECT 'education_level', label, NULL, lower(regexp_replace(education_level, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) FROM labelled
  UNION ALL SELECT 'customer_segment', label, NULL, lower(regexp_replace(customer_segment, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) FROM labelled
  UNION ALL SELECT 'payment_methods', label, NULL, lower(regexp_replace(payment_methods, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) FROM labelled
  UNION ALL SELECT 'business_registration', label, NULL, lower(regexp_replace(business_registration, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) FROM labelled
), scored AS (
  SELECT feature, label, coalesce(number, avg(label) OVER (PARTITION BY feature, text)) AS score
  FROM answers WHERE number IS NOT NULL OR text IS NOT NULL
), ranked AS (
  SELECT feature, label,
         rank() OVER (PARTITION BY feature ORDER BY score)
         + (count(*) OVER (PARTITION BY feature, score) - 1) / 2.0 AS place
  FROM scored
), areas AS (
  SELECT feature, count(*) AS n, sum(label) AS p, count(*) - sum(label) AS q, sum(place) FILTER (label = 1) AS places
  FROM ranked GROUP BY feature
), strengths AS (
  SELECT feature, n, CASE WHEN p > 0 AND q > 0 THEN (places - p * (p + 1) / 2.0) / (p * q) END AS auc FROM areas
)
SELECT f.feature, coalesce(n, 0)::BIGINT AS n, greatest(auc, 1 - auc) AS strength,
       coalesce(greatest(auc, 1 - auc) > 0.95, false) AS leaks
FROM (SELECT DISTINCT feature FROM answers) f LEFT JOIN strengths s ON s.feature = f.feature
