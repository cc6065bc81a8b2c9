-- Customer ids with two or more members rows and how their join dates differ.
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS member_rows, CAST(COUNT(DISTINCT join_date) AS BIGINT) AS distinct_dates,
       MIN(join_date) AS first_join, MAX(join_date) AS last_join,
       CAST(COUNT(*) - COUNT(DISTINCT join_date) - MAX(CASE WHEN join_date IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS exact_repeats
FROM members WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING COUNT(*) >= 2
