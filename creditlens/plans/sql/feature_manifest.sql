-- The ordered training features: the answers without the label's source.
SELECT CAST(position AS INTEGER) AS position, feature FROM (VALUES (0, 'age'), (1, 'years_experience'), (2, 'years_location'), (3, 'weekday_hours'), (4, 'weekend_hours'), (5, 'total_inventory'), (6, 'monthly_purchases'), (7, 'monthly_revenue'), (8, 'total_employees'), (9, 'business_type'), (10, 'location_type'), (11, 'ownership_type'), (12, 'education_level'), (13, 'customer_segment'), (14, 'payment_methods'), (15, 'business_registration')) t(position, feature)
