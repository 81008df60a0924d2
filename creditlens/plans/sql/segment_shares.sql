-- Share of all businesses per normalised segment, nulls in the denominator.
SELECT segment, n, n::DOUBLE / (SELECT count(*) FROM business_profiles) AS share FROM (
  SELECT lower(regexp_replace(customer_segments, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS segment, count(*) AS n FROM business_profiles GROUP BY 1) WHERE segment IS NOT NULL
