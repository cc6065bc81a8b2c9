-- Customers whose spend rank (1 + customers with strictly more) is at most 100.
WITH spend AS (
  SELECT s.customer_id, SUM(m.price) AS spend
  FROM purchases s JOIN menu m ON s.product_id = m.product_id
  WHERE s.customer_id IS NOT NULL
  GROUP BY s.customer_id
  HAVING SUM(m.price) IS NOT NULL
), ranked AS (
  SELECT customer_id, spend, RANK() OVER (ORDER BY spend DESC) AS spend_rank FROM spend
)
SELECT customer_id, CAST(spend AS BIGINT) AS spend, CAST(spend_rank AS INTEGER) AS spend_rank
FROM ranked WHERE spend_rank <= 100
