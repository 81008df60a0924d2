-- Years in operation as of 2025-03-27.
SELECT business_id, date_diff('day', coalesce(try_strptime(regexp_replace(business_start_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d')::DATE, try_strptime(regexp_replace(business_start_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y/%m/%d')::DATE, try_strptime(regexp_replace(business_start_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y')::DATE, try_strptime(regexp_replace(business_start_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')::DATE), DATE '2025-03-27') / 365.25 AS operation_years FROM business_profiles
