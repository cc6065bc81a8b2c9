-- Accounts over the history and the valid lines of both feeds.
WITH fed_purchases AS (
WITH firsts AS (
  SELECT batch_id, line_no, received_at, customer_id, order_date, product_id
  FROM purchase_feed
  QUALIFY ROW_NUMBER() OVER (PARTITION BY batch_id, line_no ORDER BY received_at) = 1
), trimmed AS (
  SELECT batch_id, line_no, received_at,
         trim(customer_id, ' ' || chr(9) || chr(13) || chr(10)) AS c,
         trim(order_date, ' ' || chr(9) || chr(13) || chr(10)) AS d,
         trim(product_id, ' ' || chr(9) || chr(13) || chr(10)) AS p
  FROM firsts
)
SELECT batch_id, line_no, c AS customer_id, CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS order_date,
       CAST(p AS BIGINT) AS product_id, received_at
FROM trimmed
WHERE c IS NOT NULL AND length(c) > 0
  AND regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
  AND regexp_full_match(p, '[0-9]+') AND try_cast(p AS BIGINT) IS NOT NULL
), fed_members AS (
WITH firsts AS (
  SELECT batch_id, line_no, received_at, customer_id, join_date
  FROM member_feed
  QUALIFY ROW_NUMBER() OVER (PARTITION BY batch_id, line_no ORDER BY received_at) = 1
), trimmed AS (
  SELECT batch_id, line_no, received_at,
         trim(customer_id, ' ' || chr(9) || chr(13) || chr(10)) AS c,
         trim(join_date, ' ' || chr(9) || chr(13) || chr(10)) AS d
  FROM firsts
)
SELECT batch_id, line_no, c AS customer_id, CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS join_date, received_at
FROM trimmed
WHERE c IS NOT NULL AND length(c) > 0
  AND regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
), bought AS (
  SELECT customer_id, order_date, product_id, 0 AS fed FROM purchases WHERE customer_id IS NOT NULL
  UNION ALL SELECT customer_id, order_date, product_id, 1 FROM fed_purchases
), joined AS (
  SELECT customer_id, min(join_date) AS join_date
  FROM (SELECT customer_id, join_date FROM members UNION ALL SELECT customer_id, join_date FROM fed_members)
  WHERE customer_id IS NOT NULL GROUP BY 1
), counted AS (
  SELECT customer_id, count(*) AS purchases, sum(fed) AS feed_purchases, max(order_date) AS last_order FROM bought GROUP BY 1
), priced AS (
  SELECT customer_id, sum(price) AS spend, sum(price * CASE WHEN product_name = 'sushi' THEN 20 ELSE 10 END) AS points
  FROM bought JOIN menu USING (product_id) GROUP BY 1
)
SELECT customer_id, coalesce(purchases, 0) AS purchases, coalesce(feed_purchases, 0) AS feed_purchases, last_order, join_date, spend, points
FROM counted FULL JOIN joined USING (customer_id) LEFT JOIN priced USING (customer_id)
