-- Sales totals at year, quarter, month and day grain plus one overall row.
WITH lines AS (
  SELECT f.* FROM fact_orders f JOIN dim_date d ON f.date_id = d.date_id
), grains AS (
  SELECT 'year' AS grain, CAST(date_trunc('year', date_id) AS DATE) AS period_start, * FROM lines
  UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', date_id) AS DATE), * FROM lines
  UNION ALL SELECT 'month', CAST(date_trunc('month', date_id) AS DATE), * FROM lines
  UNION ALL SELECT 'day', date_id, * FROM lines
  UNION ALL SELECT 'all', NULL, * FROM lines
)
SELECT grain, period_start,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(total_amount) AS DECIMAL(20, 2)) AS total_sales,
       CASE WHEN COUNT(total_amount) > 0
            THEN CAST(SUM(total_amount) AS DOUBLE) / COUNT(total_amount) END AS average_order_value
FROM grains
GROUP BY grain, period_start
ORDER BY grain, period_start NULLS FIRST
