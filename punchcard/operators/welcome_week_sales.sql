-- Per distinct enrollment, purchases and priced spend from the join day through join day + 6.
WITH enr AS (
  SELECT DISTINCT customer_id, join_date FROM members WHERE customer_id IS NOT NULL AND join_date IS NOT NULL
), week AS (
  SELECT e.customer_id, e.join_date, s.product_id
  FROM enr e JOIN purchases s
    ON s.customer_id = e.customer_id AND s.order_date >= e.join_date AND s.order_date <= e.join_date + 6
), counts AS (
  SELECT customer_id, join_date, COUNT(*) AS n FROM week GROUP BY 1, 2
), spend AS (
  SELECT w.customer_id, w.join_date, SUM(m.price) AS spend
  FROM week w JOIN menu m ON w.product_id = m.product_id GROUP BY 1, 2
)
SELECT e.customer_id, e.join_date, CAST(COALESCE(c.n, 0) AS BIGINT) AS week_purchases,
       CAST(p.spend AS BIGINT) AS week_spend
FROM enr e
LEFT JOIN counts c ON c.customer_id = e.customer_id AND c.join_date = e.join_date
LEFT JOIN spend p ON p.customer_id = e.customer_id AND p.join_date = e.join_date
