-- First purchase per customer (order_date, product_id ascending, NULLs first), then its menu names.
WITH ranked AS (
  SELECT customer_id, product_id,
         ROW_NUMBER() OVER (PARTITION BY customer_id
                            ORDER BY order_date ASC NULLS FIRST, product_id ASC NULLS FIRST) AS rn
  FROM purchases
)
SELECT r.customer_id, r.product_id, m.product_name, CAST(1 AS INTEGER) AS item_order
FROM ranked r LEFT JOIN menu m ON r.product_id = m.product_id
WHERE r.rn = 1
