WITH loads AS (
    SELECT order_id, order_timestamp, customer_id, product_id, date_id, quantity, total_amount, created_at, COUNT(*) AS copies
    FROM fact_orders
    GROUP BY ALL
), firsts AS (
    SELECT *, MIN(created_at) OVER (
        PARTITION BY order_id, order_timestamp, customer_id, product_id, date_id, quantity, total_amount
    ) AS first_loaded_at
    FROM loads
)
SELECT order_id, order_timestamp, customer_id, product_id, date_id, quantity, total_amount, first_loaded_at,
       COUNT(*) FILTER (created_at IS NULL OR created_at < first_loaded_at + INTERVAL 60 SECOND) AS kept_rows,
       CAST(SUM(copies) AS BIGINT) - kept_rows AS removed_rows
FROM firsts
GROUP BY order_id, order_timestamp, customer_id, product_id, date_id, quantity, total_amount, first_loaded_at
HAVING removed_rows > 0
