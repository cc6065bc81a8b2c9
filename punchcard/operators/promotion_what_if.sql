-- Cost of four promotions: each has a last day, a length of the welcome week and bonus products.
WITH scenarios(scenario, cutoff, days, bonus) AS (
    VALUES ('january', DATE '2021-01-31', 7, 1), ('to_date', DATE '2023-12-31', 7, 1),
           ('two_weeks', DATE '2023-12-31', 14, 1), ('week_only', DATE '2023-12-31', 7, NULL)),
lines AS (
    SELECT c.scenario, s.customer_id, CAST(m.price AS BIGINT) * 10 AS regular,
           s.order_date BETWEEN b.join_date AND b.join_date + (c.days - 1) OR coalesce(s.product_id = c.bonus, false) AS doubled
    FROM scenarios c
    JOIN purchases s ON s.order_date <= c.cutoff
    JOIN members b ON b.customer_id = s.customer_id AND b.join_date IS NOT NULL
    LEFT JOIN menu m ON m.product_id = s.product_id)
SELECT c.scenario, count(DISTINCT l.customer_id) AS customers,
       CAST(sum(l.regular * CASE WHEN l.doubled THEN 2 ELSE 1 END) AS BIGINT) AS points,
       CAST(sum(CASE WHEN l.doubled THEN l.regular WHEN l.regular IS NOT NULL THEN 0 END) AS BIGINT) AS extra_points
FROM scenarios c LEFT JOIN lines l ON l.scenario = c.scenario
GROUP BY c.scenario
