-- Purchased product ids on no menu row, with volume, buyers and date range.
SELECT s.product_id, CAST(COUNT(*) AS BIGINT) AS purchases, CAST(COUNT(DISTINCT s.customer_id) AS BIGINT) AS customers,
       MIN(s.order_date) AS first_date, MAX(s.order_date) AS last_date
FROM purchases s
WHERE s.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM menu m WHERE m.product_id = s.product_id)
GROUP BY s.product_id
