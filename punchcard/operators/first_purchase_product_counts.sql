-- Customers per product of their first purchase, named by the smallest menu name.
WITH ranked AS (
  SELECT customer_id, product_id,
         ROW_NUMBER() OVER (PARTITION BY customer_id
                            ORDER BY order_date ASC NULLS FIRST, product_id ASC NULLS FIRST) AS rn
  FROM purchases
), names AS (
  SELECT product_id, MIN(product_name) AS product_name FROM menu GROUP BY product_id
)
SELECT r.product_id, n.product_name, CAST(COUNT(*) AS BIGINT) AS customers
FROM ranked r LEFT JOIN names n ON r.product_id = n.product_id
WHERE r.rn = 1
GROUP BY r.product_id, n.product_name
