-- Units, priced revenue and distinct buyers per calendar month and purchased product id.
WITH dated AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, customer_id, product_id
  FROM purchases WHERE order_date IS NOT NULL
), counts AS (
  SELECT month, product_id, COUNT(*) AS units, COUNT(DISTINCT customer_id) AS buyers
  FROM dated GROUP BY month, product_id
), revenue AS (
  SELECT d.month, d.product_id, SUM(m.price) AS revenue
  FROM dated d JOIN menu m ON d.product_id = m.product_id
  GROUP BY d.month, d.product_id
)
SELECT c.month, c.product_id, CAST(c.units AS BIGINT) AS units, CAST(r.revenue AS BIGINT) AS revenue,
       CAST(c.buyers AS BIGINT) AS buyers
FROM counts c LEFT JOIN revenue r ON c.month = r.month AND c.product_id IS NOT DISTINCT FROM r.product_id
