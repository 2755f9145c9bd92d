-- The stored calendar plus the days of 2026-01-01 .. +364 it lacks.
WITH fresh AS (
  SELECT CAST(DATE '2026-01-01' + CAST(i AS INTEGER) AS DATE) AS date_id FROM range(365) t(i)
)
SELECT date_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day,
       CAST(quarter AS INTEGER) AS quarter, is_weekend, is_holiday
FROM dim_date
UNION ALL
SELECT date_id, CAST(year(date_id) AS INTEGER), CAST(month(date_id) AS INTEGER), CAST(day(date_id) AS INTEGER),
       CAST(quarter(date_id) AS INTEGER), dayofweek(date_id) IN (0, 6), FALSE
FROM fresh
WHERE date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL)
