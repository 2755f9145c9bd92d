-- Key values stored more than once, and null keys, per star table.
SELECT 'fact_orders' AS table_name, order_id AS key_value, CAST(COUNT(*) AS BIGINT) AS row_count
FROM fact_orders GROUP BY order_id HAVING COUNT(*) > 1 OR order_id IS NULL
UNION ALL
SELECT 'dim_customer', customer_id, COUNT(*) FROM dim_customer
GROUP BY customer_id HAVING COUNT(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'dim_product', product_id, COUNT(*) FROM dim_product
GROUP BY product_id HAVING COUNT(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'dim_date', strftime(date_id, '%Y-%m-%d'), COUNT(*) FROM dim_date
GROUP BY date_id HAVING COUNT(*) > 1 OR date_id IS NULL
