-- One month's sales (April 2025) by category and region over the star tables.
SELECT CAST(d.year AS INTEGER) AS year,
       CAST(d.month AS INTEGER) AS month,
       p.category,
       c.customer_region,
       CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS total_orders,
       CAST(SUM(f.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(f.total_amount) AS DECIMAL(20, 2)) AS total_sales,
       CASE WHEN COUNT(f.total_amount) > 0
            THEN CAST(SUM(f.total_amount) AS DOUBLE) / COUNT(f.total_amount) END AS average_order_value
FROM fact_orders f
JOIN dim_date d ON f.date_id = d.date_id
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_customer c ON f.customer_id = c.customer_id
WHERE d.year = 2025 AND d.month = 4
GROUP BY d.year, d.month, p.category, c.customer_region
ORDER BY 1, 2, 3 NULLS LAST, 4 NULLS LAST
