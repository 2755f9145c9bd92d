-- Units sold and unweighted mean unit price (each ratio rounded to 8 places) per product.
WITH lines AS (
  SELECT p.product_id, p.product_name, p.category, f.quantity,
         CASE WHEN f.quantity <> 0
              THEN ROUND(CAST(f.total_amount AS DECIMAL(38, 20)) / f.quantity, 8) END AS unit
  FROM fact_orders f
  JOIN dim_product p ON f.product_id = p.product_id
)
SELECT product_id, product_name, category,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold,
       CASE WHEN COUNT(unit) > 0 THEN CAST(SUM(unit) AS DOUBLE) / COUNT(unit) END AS average_price
FROM lines
GROUP BY product_id, product_name, category
ORDER BY total_quantity_sold DESC NULLS LAST, product_id, product_name NULLS LAST, category NULLS LAST
