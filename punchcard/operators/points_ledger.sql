-- Member purchases up to 2021-01-31 with their promotion points and the reasons.
SELECT s.customer_id, s.order_date, s.product_id, b.join_date, m.price,
       (s.order_date >= b.join_date AND s.order_date <= b.join_date + 6) AS in_welcome_week,
       (s.product_id = 1) AS is_bonus_product,
       CASE WHEN (s.order_date >= b.join_date AND s.order_date <= b.join_date + 6) OR s.product_id = 1
            THEN CAST(m.price AS BIGINT) * 20 ELSE CAST(m.price AS BIGINT) * 10 END AS points
FROM purchases s
JOIN members b ON s.customer_id = b.customer_id
LEFT JOIN menu m ON s.product_id = m.product_id
WHERE b.join_date IS NOT NULL AND s.order_date IS NOT NULL AND s.order_date <= DATE '2021-01-31'
