-- Nulls per column of the stored survey table.
SELECT column_name, n_rows, n_null, n_null::DOUBLE / n_rows AS null_share
FROM (
  SELECT count(*) AS n_rows,
         count(*) - count(response_id) AS response_id, count(*) - count(business_id) AS business_id,
         count(*) - count(agent_id) AS agent_id, count(*) - count(channel) AS channel,
         count(*) - count(submitted_at) AS submitted_at, count(*) - count(received_at) AS received_at,
         count(*) - count(age) AS age, count(*) - count(years_experience) AS years_experience,
         count(*) - count(years_location) AS years_location, count(*) - count(weekday_hours) AS weekday_hours,
         count(*) - count(weekend_hours) AS weekend_hours, count(*) - count(total_inventory) AS total_inventory,
         count(*) - count(monthly_purchases) AS monthly_purchases, count(*) - count(daily_sales) AS daily_sales,
         count(*) - count(monthly_revenue) AS monthly_revenue, count(*) - count(total_employees) AS total_employees,
         count(*) - count(business_type) AS business_type, count(*) - count(location_type) AS location_type,
         count(*) - count(ownership_type) AS ownership_type, count(*) - count(education_level) AS education_level,
         count(*) - count(customer_segment) AS customer_segment, count(*) - count(payment_methods) AS payment_methods,
         count(*) - count(business_registration) AS business_registration, count(*) - count(notes) AS notes
  FROM survey_responses
) UNPIVOT (n_null FOR column_name IN (
  response_id, business_id, agent_id, channel, submitted_at, received_at, age, years_experience,
  years_location, weekday_hours, weekend_hours, total_inventory, monthly_purchases, daily_sales,
  monthly_revenue, total_employees, business_type, location_type, ownership_type, education_level,
  customer_segment, payment_methods, business_registration, notes))
