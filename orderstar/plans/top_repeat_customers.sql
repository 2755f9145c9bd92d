-- Five customers with the most distinct orders since 2025-10-01 minus 30 days.
SELECT c.customer_id,
       c.customer_name,
       c.customer_region,
       CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS order_count,
       CAST(SUM(f.total_amount) AS DECIMAL(20, 2)) AS total_spent,
       CASE WHEN COUNT(f.total_amount) > 0
            THEN CAST(SUM(f.total_amount) AS DOUBLE) / COUNT(f.total_amount) END AS average_order_value
FROM fact_orders f
JOIN dim_customer c ON f.customer_id = c.customer_id
WHERE f.order_timestamp >= TIMESTAMP '2025-10-01 00:00:00' - INTERVAL 30 DAY
GROUP BY c.customer_id, c.customer_name, c.customer_region
ORDER BY order_count DESC, total_spent DESC NULLS LAST,
         customer_id NULLS LAST, customer_name NULLS LAST, customer_region NULLS LAST
LIMIT 5
