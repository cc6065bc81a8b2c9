-- Total spend per customer: every purchase joined to every menu row of its product.
SELECT s.customer_id, CAST(SUM(m.price) AS BIGINT) AS price
FROM purchases s LEFT JOIN menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
