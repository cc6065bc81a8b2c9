-- The most purchased menu-side product; ties to the lower id, then name, NULL last.
SELECT m.product_id, m.product_name, CAST(COUNT(m.product_id) AS BIGINT) AS product_purchased
FROM purchases s LEFT JOIN menu m ON s.product_id = m.product_id
GROUP BY m.product_id, m.product_name
ORDER BY product_purchased DESC, m.product_id ASC NULLS LAST, m.product_name ASC NULLS LAST
LIMIT 1
