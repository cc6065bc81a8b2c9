-- Ten points per currency unit, doubled for menu rows named exactly 'sushi'.
SELECT s.customer_id,
       CAST(SUM(CASE WHEN m.product_name = 'sushi' THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT) AS points
FROM purchases s LEFT JOIN menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
