WITH used AS (
    SELECT customer_id, order_id, total_amount, CAST(date_trunc('month', order_timestamp) AS DATE) AS month
    FROM fact_orders
    WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
), firsts AS (
    SELECT customer_id, MIN(month) AS cohort_month FROM used GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, COUNT(*) AS cohort_customers FROM firsts GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, cohort_customers,
       COUNT(DISTINCT customer_id) AS active_customers,
       COUNT(DISTINCT customer_id) / cohort_customers AS retention,
       COUNT(DISTINCT order_id) AS total_orders,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_sales
FROM used JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_customers
