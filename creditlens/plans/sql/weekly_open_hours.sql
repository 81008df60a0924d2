-- Weekly opening hours from times entered as text.
SELECT business_id, CAST((CASE WHEN regexp_matches(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$') AND CAST(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 2) AS INTEGER) < 60 AND coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 4), '') AS INTEGER), 0) < 60 AND (CASE WHEN upper(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 5)) <> '' THEN CAST(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) BETWEEN 1 AND 12 ELSE CAST(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) <= 23 END) THEN CASE WHEN upper(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 5)) = 'AM' THEN CAST(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) % 12 WHEN upper(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 5)) = 'PM' THEN CAST(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) % 12 + 12 ELSE CAST(regexp_extract(regexp_replace(closing_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) END END - CASE WHEN regexp_matches(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$') AND CAST(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 2) AS INTEGER) < 60 AND coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 4), '') AS INTEGER), 0) < 60 AND (CASE WHEN upper(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 5)) <> '' THEN CAST(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) BETWEEN 1 AND 12 ELSE CAST(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) <= 23 END) THEN CASE WHEN upper(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 5)) = 'AM' THEN CAST(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) % 12 WHEN upper(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 5)) = 'PM' THEN CAST(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) % 12 + 12 ELSE CAST(regexp_extract(regexp_replace(opening_time, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$', 1) AS INTEGER) END END) * days_open AS BIGINT) AS weekly_hours FROM business_profiles
