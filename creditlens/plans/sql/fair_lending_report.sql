-- Live approval and hit rates per model version and categorical answer of the scored business.
WITH s AS (SELECT DISTINCT * FROM score_log WHERE dataset = 'live'),
current AS (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY submitted_at DESC, received_at DESC, response_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM survey_responses WHERE business_id IS NOT NULL)
),
joined AS (SELECT s.*, r.* EXCLUDE (business_id) FROM s LEFT JOIN current r ON r.business_id = s.business_id AND rn = 1),
long AS (
  SELECT model_name, model_version, predicted, actual, 'business_type' AS attribute, business_type AS raw FROM joined UNION ALL
  SELECT model_name, model_version, predicted, actual, 'location_type' AS attribute, location_type AS raw FROM joined UNION ALL
  SELECT model_name, model_version, predicted, actual, 'ownership_type' AS attribute, ownership_type AS raw FROM joined UNION ALL
  SELECT model_name, model_version, predicted, actual, 'education_level' AS attribute, education_level AS raw FROM joined UNION ALL
  SELECT model_name, model_version, predicted, actual, 'customer_segment' AS attribute, customer_segment AS raw FROM joined UNION ALL
  SELECT model_name, model_version, predicted, actual, 'payment_methods' AS attribute, payment_methods AS raw FROM joined UNION ALL
  SELECT model_name, model_version, predicted, actual, 'business_registration' AS attribute, business_registration AS raw FROM joined
),
allowed(column_name, code) AS (VALUES
  ('business_type', 'retail'), ('business_type', 'service'), ('business_type', 'wholesale'),
  ('location_type', 'mall'), ('location_type', 'street'), ('location_type', 'standalone'), ('location_type', 'market'),
  ('ownership_type', 'sole_proprietor'), ('ownership_type', 'partnership'), ('ownership_type', 'limited_company'),
  ('education_level', 'certificate'), ('education_level', 'diploma'), ('education_level', 'bachelors'),
  ('education_level', 'masters'), ('education_level', 'phd'),
  ('customer_segment', 'low_income'), ('customer_segment', 'middle_income'), ('customer_segment', 'high_income'),
  ('payment_methods', 'cash_only'), ('payment_methods', 'cash_mobile'), ('payment_methods', 'all_methods'),
  ('business_registration', 'registered'), ('business_registration', 'not_registered')),
g AS (
  SELECT model_name, model_version, attribute, coalesce(code, 'unknown') AS group_value, count(*) AS n_scored,
         avg(predicted) AS approval_rate, count(*) FILTER (actual = 1) AS n_good, avg(predicted) FILTER (actual = 1) AS hit_rate
  FROM long LEFT JOIN allowed ON column_name = attribute
       AND code = lower(regexp_replace(raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))
  GROUP BY ALL
)
SELECT model_name, model_version, attribute, group_value, n_scored, approval_rate,
       approval_rate / nullif(max(approval_rate) FILTER (group_value <> 'unknown') OVER (PARTITION BY model_name, model_version, attribute), 0) AS impact_ratio,
       n_good, hit_rate
FROM g
