-- Monthly sales totals over facts that have a calendar row.
SELECT 'month' AS grain,
       CAST(date_trunc('month', f.date_id) AS DATE) AS period_start,
       CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS total_orders,
       CAST(SUM(f.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(f.total_amount) AS DECIMAL(20, 2)) AS total_sales,
       CASE WHEN COUNT(f.total_amount) > 0
            THEN CAST(SUM(f.total_amount) AS DOUBLE) / COUNT(f.total_amount) END AS average_order_value
FROM fact_orders f
JOIN dim_date d ON f.date_id = d.date_id
GROUP BY 2
ORDER BY 2
