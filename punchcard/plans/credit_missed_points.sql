-- Points for purchases whose card id matches a member only without outer white space and in capitals.
WITH enrolled AS (
    SELECT customer_id, join_date, translate(trim(customer_id, chr(32) || chr(9) || chr(13) || chr(10)),
           'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM members WHERE customer_id IS NOT NULL AND join_date IS NOT NULL),
missed AS (
    SELECT row_number() OVER () AS line, order_date, product_id, translate(trim(customer_id, chr(32) || chr(9) || chr(13) || chr(10)),
           'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM purchases
    WHERE order_date IS NOT NULL AND customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM enrolled)),
firsts AS (SELECT plain, min(join_date) AS join_date FROM enrolled GROUP BY plain)
SELECT s.plain AS customer_id, f.join_date, count(DISTINCT s.line) AS purchases,
       CAST(sum(CAST(m.price AS BIGINT) * CASE WHEN s.order_date BETWEEN f.join_date AND f.join_date + 6 OR s.product_id = 1
                                               THEN 20 ELSE 10 END) AS BIGINT) AS points
FROM missed s JOIN firsts f ON f.plain = s.plain LEFT JOIN menu m ON m.product_id = s.product_id
GROUP BY s.plain, f.join_date
