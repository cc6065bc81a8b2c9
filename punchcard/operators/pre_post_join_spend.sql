-- Per member, flagged sale rows and priced spend before joining and from the join day on.
WITH rows AS (
  SELECT s.customer_id, m.price,
         COALESCE(s.order_date >= b.join_date, false) AS is_post
  FROM purchases s
  JOIN members b ON s.customer_id = b.customer_id
  LEFT JOIN menu m ON s.product_id = m.product_id
)
SELECT customer_id,
       CAST(COUNT(*) FILTER (WHERE NOT is_post) AS BIGINT) AS pre_rows,
       CAST(SUM(price) FILTER (WHERE NOT is_post) AS BIGINT) AS pre_spend,
       CAST(COUNT(*) FILTER (WHERE is_post) AS BIGINT) AS post_rows,
       CAST(SUM(price) FILTER (WHERE is_post) AS BIGINT) AS post_spend
FROM rows GROUP BY customer_id
