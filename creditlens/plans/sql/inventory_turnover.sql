-- Monthly sales over inventory value, null for zero inventory.
SELECT business_id, CASE WHEN inventory_value <> 0 THEN monthly_sales::DOUBLE / inventory_value END AS turnover FROM business_profiles
