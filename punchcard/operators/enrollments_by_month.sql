-- Distinct enrollments per join month, distinct customers, and enrollments with a purchase on/after joining.
WITH enr AS (
  SELECT DISTINCT customer_id, join_date FROM members WHERE customer_id IS NOT NULL AND join_date IS NOT NULL
)
SELECT CAST(date_trunc('month', e.join_date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS enrollments,
       CAST(COUNT(DISTINCT e.customer_id) AS BIGINT) AS customers,
       CAST(SUM(CASE WHEN EXISTS (SELECT 1 FROM purchases s WHERE s.customer_id = e.customer_id
                                  AND s.order_date >= e.join_date) THEN 1 ELSE 0 END) AS BIGINT) AS active
FROM enr e
GROUP BY 1
