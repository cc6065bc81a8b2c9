-- Distinct non-null purchase days per customer.
SELECT customer_id, CAST(COUNT(DISTINCT order_date) AS BIGINT) AS daysvisited
FROM purchases
GROUP BY customer_id
