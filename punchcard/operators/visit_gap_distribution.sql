-- Returns and distinct card holders per number of days since the previous visit day (walk-ins left out).
WITH days AS (
  SELECT DISTINCT customer_id, order_date FROM purchases
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND customer_id <> 'WALKIN'
), gaps AS (
  SELECT customer_id,
         CAST(order_date - LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS INTEGER) AS gap_days
  FROM days
)
SELECT gap_days, CAST(COUNT(*) AS BIGINT) AS returns, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM gaps WHERE gap_days IS NOT NULL
GROUP BY gap_days
