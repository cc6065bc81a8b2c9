-- Per order day, distinct buyers split by whether it is their first purchase day.
WITH days AS (
  SELECT DISTINCT customer_id, order_date FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), firsts AS (
  SELECT customer_id, MIN(order_date) AS first_day FROM days GROUP BY customer_id
)
SELECT d.order_date, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(SUM(CASE WHEN d.order_date = f.first_day THEN 1 ELSE 0 END) AS BIGINT) AS new_customers,
       CAST(COUNT(*) - SUM(CASE WHEN d.order_date = f.first_day THEN 1 ELSE 0 END) AS BIGINT) AS returning_customers
FROM days d JOIN firsts f ON d.customer_id = f.customer_id
GROUP BY d.order_date
