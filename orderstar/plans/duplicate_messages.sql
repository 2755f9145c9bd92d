-- Message payloads delivered more than once, compared byte for byte.
SELECT MIN(seq) AS first_seq, MAX(seq) AS last_seq, CAST(COUNT(*) AS BIGINT) AS copies
FROM order_messages
WHERE value IS NOT NULL
GROUP BY value
HAVING COUNT(*) > 1
