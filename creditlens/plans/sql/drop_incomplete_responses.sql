-- Stored rows with a business and all 17 answers present.
SELECT * FROM survey_responses
WHERE business_id IS NOT NULL AND age IS NOT NULL AND years_experience IS NOT NULL
  AND years_location IS NOT NULL AND weekday_hours IS NOT NULL AND weekend_hours IS NOT NULL
  AND total_inventory IS NOT NULL AND monthly_purchases IS NOT NULL AND daily_sales IS NOT NULL
  AND monthly_revenue IS NOT NULL AND total_employees IS NOT NULL AND business_type IS NOT NULL
  AND location_type IS NOT NULL AND ownership_type IS NOT NULL AND education_level IS NOT NULL
  AND customer_segment IS NOT NULL AND payment_methods IS NOT NULL AND business_registration IS NOT NULL
