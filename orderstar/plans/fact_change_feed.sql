-- Fact rows created after 2025-09-01, reported as inserts.
SELECT *, 'INSERT' AS change_type FROM fact_orders WHERE created_at > TIMESTAMP '2025-09-01 00:00:00'
