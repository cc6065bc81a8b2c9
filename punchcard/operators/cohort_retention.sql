-- Per join-month cohort and months since joining: distinct customers buying that month over cohort size.
WITH enr AS (
  SELECT DISTINCT customer_id, join_date, CAST(date_trunc('month', join_date) AS DATE) AS cohort
  FROM members WHERE customer_id IS NOT NULL AND join_date IS NOT NULL
), sizes AS (
  SELECT cohort, COUNT(DISTINCT customer_id) AS cohort_customers FROM enr GROUP BY cohort
), active AS (
  SELECT e.cohort,
         CAST((year(s.order_date) * 12 + month(s.order_date)) - (year(e.join_date) * 12 + month(e.join_date)) AS INTEGER)
           AS months_since,
         COUNT(DISTINCT e.customer_id) AS active
  FROM enr e JOIN purchases s ON s.customer_id = e.customer_id AND s.order_date >= e.join_date
  GROUP BY 1, 2
)
SELECT a.cohort, a.months_since, CAST(z.cohort_customers AS BIGINT) AS cohort_customers,
       CAST(a.active AS BIGINT) AS active, a.active / z.cohort_customers AS retention
FROM active a JOIN sizes z ON z.cohort = a.cohort
