-- Owner age in years as of 2025-03-27 from birth dates entered as text.
SELECT business_id, CAST(2025 - year(coalesce(try_strptime(regexp_replace(owner_birth_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d')::DATE, try_strptime(regexp_replace(owner_birth_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y/%m/%d')::DATE, try_strptime(regexp_replace(owner_birth_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y')::DATE, try_strptime(regexp_replace(owner_birth_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')::DATE)) AS INTEGER) AS age_years FROM business_profiles
