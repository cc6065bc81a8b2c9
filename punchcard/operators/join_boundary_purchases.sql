-- Per distinct enrollment: last day before joining, join-day purchases and first day after.
WITH enr AS (
  SELECT DISTINCT customer_id, join_date FROM members WHERE customer_id IS NOT NULL AND join_date IS NOT NULL
), days AS (
  SELECT customer_id, order_date, COUNT(*) AS n FROM purchases
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
), bounds AS (
  SELECT e.customer_id, e.join_date,
         MAX(d.order_date) FILTER (WHERE d.order_date < e.join_date) AS last_before,
         MIN(d.order_date) FILTER (WHERE d.order_date > e.join_date) AS first_after,
         SUM(d.n) FILTER (WHERE d.order_date = e.join_date) AS join_day_count
  FROM enr e LEFT JOIN days d ON d.customer_id = e.customer_id
  GROUP BY 1, 2
)
SELECT b.customer_id, b.join_date, b.last_before, CAST(COALESCE(db.n, 0) AS BIGINT) AS before_count,
       CAST(COALESCE(b.join_day_count, 0) AS BIGINT) AS join_day_count,
       b.first_after, CAST(COALESCE(da.n, 0) AS BIGINT) AS after_count
FROM bounds b
LEFT JOIN days db ON db.customer_id = b.customer_id AND db.order_date = b.last_before
LEFT JOIN days da ON da.customer_id = b.customer_id AND da.order_date = b.first_after
