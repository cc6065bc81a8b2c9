-- Customers per number of distinct visit days.
SELECT daysvisited, CAST(COUNT(*) AS BIGINT) AS customers
FROM (SELECT customer_id, CAST(COUNT(DISTINCT order_date) AS BIGINT) AS daysvisited
      FROM purchases GROUP BY customer_id)
GROUP BY daysvisited
