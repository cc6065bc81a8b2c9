-- Units and loyalty points per menu-side (product_id, product_name), 'sushi' doubled.
SELECT m.product_id, m.product_name, CAST(COUNT(*) AS BIGINT) AS units,
       CAST(SUM(CASE WHEN m.product_name = 'sushi' THEN CAST(m.price AS BIGINT) * 20
                     ELSE CAST(m.price AS BIGINT) * 10 END) AS BIGINT) AS points
FROM purchases s JOIN menu m ON s.product_id = m.product_id
GROUP BY m.product_id, m.product_name
