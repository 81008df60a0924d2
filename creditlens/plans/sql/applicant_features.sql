-- One applicant row per business in the current survey or the registry (full outer join).
WITH d AS (SELECT DISTINCT * FROM survey_responses WHERE business_id IS NOT NULL),
cur AS (
  SELECT business_id, response_id, daily_sales, monthly_revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY submitted_at DESC, received_at DESC, response_id DESC) AS rn
    FROM d) WHERE rn = 1
),
s AS (SELECT DISTINCT * FROM sales_records),
r AS (SELECT business_id, count(*) AS n_sales, sum(amount) AS amount_sum FROM s GROUP BY 1)
SELECT coalesce(cur.business_id, p.business_id) AS business_id,
       cur.business_id IS NOT NULL AS in_survey, p.business_id IS NOT NULL AS in_profile,
       cur.response_id, cur.daily_sales, cur.monthly_revenue, bf.weekly_hours, bf.turnover,
       CASE WHEN p.business_id IS NOT NULL THEN coalesce(r.n_sales, 0) END AS n_sales,
       CASE WHEN p.business_id IS NOT NULL THEN coalesce(r.amount_sum, 0.0) END AS amount_sum
FROM cur FULL OUTER JOIN business_profiles p ON p.business_id = cur.business_id
LEFT JOIN r ON r.business_id = p.business_id
LEFT JOIN (
WITH s AS (SELECT lower(regexp_replace(customer_segments, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS segment, count(*)::DOUBLE / (SELECT count(*) FROM business_profiles) AS share FROM business_profiles GROUP BY 1)
SELECT business_id, CAST(2025 - year(coalesce(try_strptime(regexp_replace(owner_birth_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d')::DATE, try_strptime(regexp_replace(owner_birth_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y/%m/%d')::DATE, try_strptime(regexp_replace(owner_birth_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y')::DATE, try_strptime(regexp_replace(owner_birth_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')::DATE)) AS INTEGER) AS age_years, date_diff('day', coalesce(try_strptime(regexp_replace(business_start_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d')::DATE, try_strptime(regexp_replace(business_start_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y/%m/%d')::DATE, try_strptime(regexp_replace(business_start_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y')::DATE, try_strptime(regexp_replace(business_start_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')::DATE), DATE '2025-03-27') / 365.25 AS operation_years, CAST((CASE WHEN regexp_matches(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$') AND CAST(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 2) AS INTEGER) < 60 AND coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 4), '') AS INTEGER), 0) < 60 AND (CASE WHEN upper(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 5)) <> '' THEN CAST(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) BETWEEN 1 AND 12 ELSE CAST(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) <= 23 END) THEN CASE WHEN upper(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 5)) = 'AM' THEN CAST(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) % 12 WHEN upper(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 5)) = 'PM' THEN CAST(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) % 12 + 12 ELSE CAST(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) END END - CASE WHEN regexp_matches(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$') AND CAST(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 2) AS INTEGER) < 60 AND coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 4), '') AS INTEGER), 0) < 60 AND (CASE WHEN upper(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 5)) <> '' THEN CAST(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) BETWEEN 1 AND 12 ELSE CAST(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) <= 23 END) THEN CASE WHEN upper(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 5)) = 'AM' THEN CAST(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) % 12 WHEN upper(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 5)) = 'PM' THEN CAST(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) % 12 + 12 ELSE CAST(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) END END) * days_open AS BIGINT) AS weekly_hours, CASE WHEN inventory_value <> 0 THEN monthly_sales::DOUBLE / inventory_value END AS turnover,
  coalesce((SELECT share FROM s WHERE segment = 'retail'), 0.0) AS share_retail,
  coalesce((SELECT share FROM s WHERE segment = 'service'), 0.0) AS share_service,
  coalesce((SELECT share FROM s WHERE segment = 'wholesale'), 0.0) AS share_wholesale
FROM business_profiles
) bf ON bf.business_id = p.business_id
