-- Per order day and member flag: flagged sale rows, distinct customers and priced spend.
WITH flagged AS (
  SELECT s.order_date, s.customer_id, m.price,
         CASE WHEN s.order_date >= b.join_date THEN 'Y' ELSE 'N' END AS member_flag
  FROM purchases s
  LEFT JOIN members b ON s.customer_id = b.customer_id
  LEFT JOIN menu m ON s.product_id = m.product_id
)
SELECT order_date, member_flag, CAST(COUNT(*) AS BIGINT) AS sale_rows,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers, CAST(SUM(price) AS BIGINT) AS spend
FROM flagged GROUP BY order_date, member_flag
