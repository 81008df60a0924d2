-- Codes of stored categorical values in ascending binary order; null stays null.
WITH d AS (SELECT DISTINCT * FROM survey_responses),
v_business_type AS (SELECT business_type AS v, CAST(row_number() OVER (ORDER BY business_type) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT business_type FROM d WHERE business_type IS NOT NULL)),
v_location_type AS (SELECT location_type AS v, CAST(row_number() OVER (ORDER BY location_type) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT location_type FROM d WHERE location_type IS NOT NULL)),
v_ownership_type AS (SELECT ownership_type AS v, CAST(row_number() OVER (ORDER BY ownership_type) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT ownership_type FROM d WHERE ownership_type IS NOT NULL)),
v_education_level AS (SELECT education_level AS v, CAST(row_number() OVER (ORDER BY education_level) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT education_level FROM d WHERE education_level IS NOT NULL)),
v_customer_segment AS (SELECT customer_segment AS v, CAST(row_number() OVER (ORDER BY customer_segment) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT customer_segment FROM d WHERE customer_segment IS NOT NULL)),
v_payment_methods AS (SELECT payment_methods AS v, CAST(row_number() OVER (ORDER BY payment_methods) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT payment_methods FROM d WHERE payment_methods IS NOT NULL)),
v_business_registration AS (SELECT business_registration AS v, CAST(row_number() OVER (ORDER BY business_registration) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT business_registration FROM d WHERE business_registration IS NOT NULL))
SELECT response_id, (SELECT code FROM v_business_type WHERE v = d.business_type) AS business_type, (SELECT code FROM v_location_type WHERE v = d.location_type) AS location_type, (SELECT code FROM v_ownership_type WHERE v = d.ownership_type) AS ownership_type, (SELECT code FROM v_education_level WHERE v = d.education_level) AS education_level, (SELECT code FROM v_customer_segment WHERE v = d.customer_segment) AS customer_segment, (SELECT code FROM v_payment_methods WHERE v = d.payment_methods) AS payment_methods, (SELECT code FROM v_business_registration WHERE v = d.business_registration) AS business_registration
FROM d
