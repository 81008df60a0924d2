-- Year, month, day and hour of sale and arrival times per distinct record.
SELECT DISTINCT record_id, CAST(year(sold_at) AS INTEGER) AS sold_year, CAST(month(sold_at) AS INTEGER) AS sold_month,
  CAST(day(sold_at) AS INTEGER) AS sold_day, CAST(hour(sold_at) AS INTEGER) AS sold_hour,
  CAST(year(recorded_at) AS INTEGER) AS recorded_year, CAST(month(recorded_at) AS INTEGER) AS recorded_month,
  CAST(day(recorded_at) AS INTEGER) AS recorded_day, CAST(hour(recorded_at) AS INTEGER) AS recorded_hour
FROM sales_records
