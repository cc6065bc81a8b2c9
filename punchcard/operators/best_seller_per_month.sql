-- Per calendar month, the menu-side products with the most joined purchases, ties kept.
WITH counted AS (
  SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS month, m.product_id, m.product_name,
         COUNT(*) AS product_purchased
  FROM purchases s JOIN menu m ON s.product_id = m.product_id
  WHERE s.order_date IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT month, product_id, product_name, CAST(product_purchased AS BIGINT) AS product_purchased
FROM counted
QUALIFY product_purchased = MAX(product_purchased) OVER (PARTITION BY month)
