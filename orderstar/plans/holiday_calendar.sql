-- The stored calendar with is_holiday set from the supplied holiday dates.
SELECT d.date_id, CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
       CAST(d.day AS INTEGER) AS day, CAST(d.quarter AS INTEGER) AS quarter, d.is_weekend,
       d.date_id IN (SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL) AS is_holiday
FROM dim_date d
