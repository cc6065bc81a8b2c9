-- Distinct products and priced spend per member over purchases strictly before a join date.
SELECT s.customer_id, CAST(COUNT(DISTINCT s.product_id) AS BIGINT) AS total_items,
       CAST(SUM(m.price) AS BIGINT) AS total_amount
FROM purchases s
JOIN members b ON s.customer_id = b.customer_id
LEFT JOIN menu m ON s.product_id = m.product_id
WHERE s.order_date < b.join_date
GROUP BY s.customer_id
