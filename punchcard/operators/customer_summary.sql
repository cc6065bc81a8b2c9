-- One profile row per customer: counts, spend, visits, date range, membership and points.
WITH base AS (
  SELECT customer_id, COUNT(*) AS purchases, COUNT(DISTINCT order_date) AS visit_days,
         MIN(order_date) AS first_order, MAX(order_date) AS last_order
  FROM purchases GROUP BY customer_id
), priced AS (
  SELECT s.customer_id, SUM(m.price) AS spend,
         SUM(CASE WHEN m.product_name = 'sushi' THEN m.price * 20 ELSE m.price * 10 END) AS points
  FROM purchases s JOIN menu m ON s.product_id = m.product_id
  GROUP BY s.customer_id
), mem AS (
  SELECT customer_id, MIN(join_date) AS join_date FROM members WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT b.customer_id, CAST(b.purchases AS BIGINT) AS purchases, CAST(p.spend AS BIGINT) AS spend,
       CAST(b.visit_days AS BIGINT) AS visit_days, b.first_order, b.last_order,
       mem.customer_id IS NOT NULL AS is_member, mem.join_date, CAST(p.points AS BIGINT) AS points
FROM base b
LEFT JOIN priced p ON b.customer_id IS NOT DISTINCT FROM p.customer_id
LEFT JOIN mem ON b.customer_id = mem.customer_id
