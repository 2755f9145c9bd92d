-- Eleven data-quality checks: repeated and null keys per table, orphan facts per link.
WITH fk AS (SELECT order_id AS k, COUNT(*) AS n FROM fact_orders GROUP BY order_id),
     ck AS (SELECT customer_id AS k, COUNT(*) AS n FROM dim_customer GROUP BY customer_id),
     pk AS (SELECT product_id AS k, COUNT(*) AS n FROM dim_product GROUP BY product_id),
     dk AS (SELECT date_id AS k, COUNT(*) AS n FROM dim_date GROUP BY date_id)
SELECT 'duplicate_keys:fact_orders' AS check_name, CAST(COUNT(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS violations FROM fk
UNION ALL SELECT 'null_keys:fact_orders', CAST(COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) FROM fk
UNION ALL SELECT 'duplicate_keys:dim_customer', COUNT(*) FILTER (WHERE k IS NOT NULL AND n > 1) FROM ck
UNION ALL SELECT 'null_keys:dim_customer', COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) FROM ck
UNION ALL SELECT 'duplicate_keys:dim_product', COUNT(*) FILTER (WHERE k IS NOT NULL AND n > 1) FROM pk
UNION ALL SELECT 'null_keys:dim_product', COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) FROM pk
UNION ALL SELECT 'duplicate_keys:dim_date', COUNT(*) FILTER (WHERE k IS NOT NULL AND n > 1) FROM dk
UNION ALL SELECT 'null_keys:dim_date', COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) FROM dk
UNION ALL SELECT 'orphans:customer', COUNT(*) FROM fact_orders f
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = f.customer_id)
UNION ALL SELECT 'orphans:product', COUNT(*) FROM fact_orders f
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = f.product_id)
UNION ALL SELECT 'orphans:date', COUNT(*) FROM fact_orders f
  WHERE date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.date_id)
