-- Member ids that match no purchase id exactly.
SELECT b.customer_id, CAST(COUNT(*) AS BIGINT) AS member_rows, MIN(b.join_date) AS join_date
FROM members b
WHERE b.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM purchases s WHERE s.customer_id = b.customer_id)
GROUP BY b.customer_id
