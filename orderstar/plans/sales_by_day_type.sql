-- Sales split by weekend and holiday flags, holidays from the supplied list.
WITH cal AS (
  SELECT d.date_id, d.is_weekend,
         d.date_id IN (SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL) AS is_holiday
  FROM dim_date d
)
SELECT c.is_weekend, c.is_holiday,
       CAST(COUNT(DISTINCT f.date_id) AS BIGINT) AS days,
       CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS total_orders,
       CAST(SUM(f.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(f.total_amount) AS DECIMAL(20, 2)) AS total_sales,
       CASE WHEN COUNT(f.total_amount) > 0
            THEN CAST(SUM(f.total_amount) AS DOUBLE) / COUNT(f.total_amount) END AS average_order_value
FROM fact_orders f
JOIN cal c ON f.date_id = c.date_id
GROUP BY c.is_weekend, c.is_holiday
ORDER BY 1, 2
