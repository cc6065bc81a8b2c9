-- Spend by join-month cohort and calendar months since joining, purchases from the join day on.
WITH enr AS (
  SELECT DISTINCT customer_id, join_date FROM members WHERE customer_id IS NOT NULL AND join_date IS NOT NULL
), pairs AS (
  SELECT e.customer_id, e.join_date, s.order_date, s.product_id,
         CAST(date_trunc('month', e.join_date) AS DATE) AS cohort,
         CAST((year(s.order_date) * 12 + month(s.order_date)) - (year(e.join_date) * 12 + month(e.join_date)) AS INTEGER)
           AS months_since
  FROM enr e JOIN purchases s ON s.customer_id = e.customer_id AND s.order_date >= e.join_date
), counts AS (
  SELECT cohort, months_since, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS purchases
  FROM pairs GROUP BY 1, 2
), spend AS (
  SELECT p.cohort, p.months_since, SUM(m.price) AS spend
  FROM pairs p JOIN menu m ON p.product_id = m.product_id GROUP BY 1, 2
)
SELECT c.cohort, c.months_since, CAST(c.customers AS BIGINT) AS customers, CAST(c.purchases AS BIGINT) AS purchases,
       CAST(s.spend AS BIGINT) AS spend
FROM counts c LEFT JOIN spend s ON s.cohort = c.cohort AND s.months_since = c.months_since
