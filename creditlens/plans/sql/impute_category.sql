-- Categorical nulls replaced by 'missing'; other values as stored.
SELECT DISTINCT response_id, coalesce(business_type, 'missing') AS business_type, coalesce(location_type, 'missing') AS location_type, coalesce(ownership_type, 'missing') AS ownership_type, coalesce(education_level, 'missing') AS education_level, coalesce(customer_segment, 'missing') AS customer_segment, coalesce(payment_methods, 'missing') AS payment_methods, coalesce(business_registration, 'missing') AS business_registration
FROM survey_responses
