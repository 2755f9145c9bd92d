-- Fact rows whose non-null foreign key has no dimension row, counted per key value.
SELECT 'customer' AS dimension, customer_id AS key_value, CAST(COUNT(*) AS BIGINT) AS fact_rows
FROM fact_orders f
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = f.customer_id)
GROUP BY customer_id
UNION ALL
SELECT 'product', product_id, COUNT(*)
FROM fact_orders f
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = f.product_id)
GROUP BY product_id
UNION ALL
SELECT 'date', strftime(date_id, '%Y-%m-%d'), COUNT(*)
FROM fact_orders f
WHERE date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.date_id)
GROUP BY date_id
