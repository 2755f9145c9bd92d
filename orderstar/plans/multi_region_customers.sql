-- Customers with more than one region among their matched current dimension rows.
SELECT c.customer_id, c.customer_name,
       CAST(COUNT(DISTINCT c.customer_region) AS BIGINT) AS region_count
FROM fact_orders f
JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name
HAVING COUNT(DISTINCT c.customer_region) > 1
ORDER BY region_count DESC, customer_id, customer_name NULLS LAST
