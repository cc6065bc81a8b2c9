-- Groups of two or more identical purchase rows, NULLs grouping together.
SELECT customer_id, order_date, product_id, CAST(COUNT(*) AS BIGINT) AS copies
FROM purchases GROUP BY customer_id, order_date, product_id HAVING COUNT(*) >= 2
