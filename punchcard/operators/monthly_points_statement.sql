-- Promotion points per member and month without a cutoff, with the running month-end balance.
WITH rows AS (
  SELECT s.customer_id, CAST(date_trunc('month', s.order_date) AS DATE) AS month,
         CASE WHEN (s.order_date >= b.join_date AND s.order_date <= b.join_date + 6) OR s.product_id = 1
              THEN CAST(m.price AS BIGINT) * 20 ELSE CAST(m.price AS BIGINT) * 10 END AS points
  FROM purchases s
  JOIN members b ON s.customer_id = b.customer_id
  LEFT JOIN menu m ON s.product_id = m.product_id
  WHERE b.join_date IS NOT NULL AND s.order_date IS NOT NULL
), monthly AS (
  SELECT customer_id, month, SUM(points) AS month_points FROM rows GROUP BY 1, 2
)
SELECT customer_id, month, CAST(month_points AS BIGINT) AS month_points,
       CAST(SUM(month_points) OVER (PARTITION BY customer_id ORDER BY month
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM monthly
