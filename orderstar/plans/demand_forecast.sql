WITH known AS (
    SELECT product_id, COALESCE(quantity, 0) AS units,
           (date_diff('day', CAST(order_timestamp AS DATE), DATE '2025-09-01') - 1) // 30 AS period
    FROM fact_orders
    WHERE product_id IS NOT NULL AND order_timestamp < TIMESTAMP '2025-09-01'
)
SELECT product_id,
       CAST(COALESCE(SUM(units) FILTER (period = 0), 0) AS BIGINT) AS recent_units,
       GREATEST(SUM(units * pow(0.7, period)) * (1 - 0.7) / (1 - pow(0.7, MAX(period) + 1)), 0) AS forecast_units
FROM known
GROUP BY product_id
