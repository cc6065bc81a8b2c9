-- Every sale with its member flag; a member sale ranks one after the customer's member sales on earlier days.
WITH member_days AS (
  SELECT p.customer_id, p.order_date, COUNT(*) AS sales
  FROM purchases p
  JOIN members b ON b.customer_id = p.customer_id AND b.join_date <= p.order_date
  LEFT JOIN menu m ON m.product_id = p.product_id
  GROUP BY ALL
), places AS (
  SELECT d.customer_id, d.order_date, 1 + COALESCE(SUM(e.sales), 0) AS place
  FROM member_days d
  LEFT JOIN member_days e ON e.customer_id = d.customer_id AND e.order_date < d.order_date
  GROUP BY ALL
)
SELECT p.customer_id, p.order_date, m.product_name, m.price,
       IF(b.join_date <= p.order_date, 'Y', 'N') AS member_flag,
       CAST(IF(b.join_date <= p.order_date, r.place, NULL) AS INTEGER) AS ranking
FROM purchases p
LEFT JOIN members b ON b.customer_id = p.customer_id
LEFT JOIN menu m ON m.product_id = p.product_id
LEFT JOIN places r ON r.customer_id = p.customer_id AND r.order_date = p.order_date
