-- Per customer, the menu-side products with the highest purchase count, ties kept.
WITH counted AS (
  SELECT s.customer_id, m.product_id, m.product_name, COUNT(m.product_id) AS product_purchased
  FROM purchases s LEFT JOIN menu m ON s.product_id = m.product_id
  GROUP BY s.customer_id, m.product_id, m.product_name
), ranked AS (
  SELECT *, RANK() OVER (PARTITION BY customer_id ORDER BY product_purchased DESC) AS rank_order
  FROM counted
)
SELECT customer_id, product_id, product_name, CAST(product_purchased AS BIGINT) AS product_purchased,
       CAST(rank_order AS INTEGER) AS rank_order
FROM ranked WHERE rank_order = 1
