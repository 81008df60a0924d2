-- One indicator per normalised customer segment.
SELECT business_id, CAST(coalesce(lower(regexp_replace(customer_segments, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = 'retail', false) AS INTEGER) AS segment_retail, CAST(coalesce(lower(regexp_replace(customer_segments, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = 'service', false) AS INTEGER) AS segment_service, CAST(coalesce(lower(regexp_replace(customer_segments, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = 'wholesale', false) AS INTEGER) AS segment_wholesale FROM business_profiles
