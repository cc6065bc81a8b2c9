-- Members' points up to 2021-01-31: doubled in the join week (join day + 0..6) or for product 1.
SELECT s.customer_id,
       CAST(SUM(CASE WHEN (s.order_date >= b.join_date AND s.order_date <= b.join_date + 6) OR s.product_id = 1
                     THEN CAST(m.price AS BIGINT) * 20 ELSE CAST(m.price AS BIGINT) * 10 END) AS BIGINT) AS points
FROM purchases s
JOIN members b ON s.customer_id = b.customer_id
LEFT JOIN menu m ON s.product_id = m.product_id
WHERE b.join_date IS NOT NULL AND s.order_date <= DATE '2021-01-31'
GROUP BY s.customer_id
