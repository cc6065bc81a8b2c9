-- Purchase/member pairs on each customer's earliest order day strictly after a join date.
WITH pairs AS (
  SELECT s.customer_id, s.order_date, b.join_date, s.product_id,
         RANK() OVER (PARTITION BY s.customer_id ORDER BY s.order_date) AS rank_order
  FROM purchases s JOIN members b ON s.customer_id = b.customer_id
  WHERE s.order_date > b.join_date
)
SELECT customer_id, order_date, join_date, product_id, CAST(rank_order AS INTEGER) AS rank_order
FROM pairs WHERE rank_order = 1
