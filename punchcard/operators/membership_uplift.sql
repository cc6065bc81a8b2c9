-- Joiners' and non-members' change of spend from the three months before to the three after each join month.
WITH joined AS (
  SELECT customer_id, date_trunc('month', min(join_date)) AS m FROM members WHERE customer_id IS NOT NULL GROUP BY 1
), priced AS (
  SELECT p.customer_id, date_trunc('month', p.order_date) AS bought,
         coalesce((SELECT sum(price) FROM menu n WHERE n.product_id = p.product_id), 0) AS spend
  FROM purchases p WHERE p.customer_id IS NOT NULL AND p.order_date IS NOT NULL
), compared AS (
  SELECT m, customer_id, true AS joiner FROM joined WHERE m IS NOT NULL
  UNION ALL
  SELECT m, customer_id, false
  FROM (SELECT DISTINCT m FROM joined WHERE m IS NOT NULL),
       (SELECT DISTINCT customer_id FROM priced WHERE customer_id <> 'WALKIN' AND customer_id NOT IN (SELECT customer_id FROM joined))
), changes AS (
  SELECT c.m, c.joiner, c.customer_id, sum(CASE WHEN p.bought > c.m THEN p.spend ELSE -p.spend END) AS change
  FROM compared c JOIN priced p
    ON p.customer_id = c.customer_id AND p.bought <> c.m
   AND p.bought BETWEEN c.m - INTERVAL 3 MONTH AND c.m + INTERVAL 3 MONTH
  GROUP BY ALL HAVING bool_or(p.bought < c.m)
)
SELECT CAST(m AS DATE) AS join_month, count(*) FILTER (joiner) AS joiners, count(*) FILTER (NOT joiner) AS non_members,
       avg(change) FILTER (joiner) AS joiner_change, avg(change) FILTER (NOT joiner) AS non_member_change,
       avg(change) FILTER (joiner) - avg(change) FILTER (NOT joiner) AS uplift,
       m >= DATE '2021-04-01' AND m <= DATE '2023-09-01' AS full_windows
FROM changes GROUP BY m HAVING count(*) FILTER (joiner) > 0
