-- Per order day: purchase rows, distinct customers and priced revenue.
WITH counts AS (
  SELECT order_date, COUNT(*) AS purchases, COUNT(DISTINCT customer_id) AS customers
  FROM purchases GROUP BY order_date
), revenue AS (
  SELECT s.order_date, SUM(m.price) AS revenue
  FROM purchases s JOIN menu m ON s.product_id = m.product_id
  GROUP BY s.order_date
)
SELECT c.order_date, CAST(c.purchases AS BIGINT) AS purchases, CAST(c.customers AS BIGINT) AS customers,
       CAST(r.revenue AS BIGINT) AS revenue
FROM counts c LEFT JOIN revenue r ON c.order_date IS NOT DISTINCT FROM r.order_date
