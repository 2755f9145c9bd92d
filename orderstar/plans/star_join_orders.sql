-- Each fact row with its calendar, product and customer attributes.
SELECT f.order_id, f.order_timestamp, f.customer_id, f.product_id, f.date_id, f.quantity, f.total_amount,
       CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month, CAST(d.quarter AS INTEGER) AS quarter,
       d.is_weekend, p.product_name, p.category, c.customer_name, c.customer_region
FROM fact_orders f
JOIN dim_date d ON f.date_id = d.date_id
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_customer c ON f.customer_id = c.customer_id
