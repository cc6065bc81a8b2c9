-- Every purchase joined to its members and menu rows, flagged Y from the join day on.
SELECT s.customer_id, s.order_date, s.product_id, b.join_date, m.product_name, m.price,
       CASE WHEN s.order_date >= b.join_date THEN 'Y' ELSE 'N' END AS member_flag
FROM purchases s
LEFT JOIN members b ON s.customer_id = b.customer_id
LEFT JOIN menu m ON s.product_id = m.product_id
