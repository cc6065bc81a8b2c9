-- Purchases, priced spend and date range per (customer, purchased product id).
WITH counts AS (
  SELECT customer_id, product_id, COUNT(*) AS purchases, MIN(order_date) AS first_date, MAX(order_date) AS last_date
  FROM purchases GROUP BY customer_id, product_id
), spend AS (
  SELECT s.customer_id, s.product_id, SUM(m.price) AS spend
  FROM purchases s JOIN menu m ON s.product_id = m.product_id
  GROUP BY s.customer_id, s.product_id
)
SELECT c.customer_id, c.product_id, CAST(c.purchases AS BIGINT) AS purchases, CAST(p.spend AS BIGINT) AS spend,
       c.first_date, c.last_date
FROM counts c LEFT JOIN spend p
  ON c.customer_id IS NOT DISTINCT FROM p.customer_id AND c.product_id IS NOT DISTINCT FROM p.product_id
