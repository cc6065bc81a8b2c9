-- Per order day over on-time valid lines (order day at most 2 days before arrival day, UTC).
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
), lines AS (
  SELECT batch_id, line_no, c AS customer_id, CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS order_date,
         CAST(p AS BIGINT) AS product_id, received_at
  FROM trimmed
  WHERE c IS NOT NULL AND length(c) > 0
    AND regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(p, '[0-9]+') AND try_cast(p AS BIGINT) IS NOT NULL
)
, timely AS (
  SELECT * FROM lines WHERE order_date >= CAST(timezone('UTC', received_at) AS DATE) - 2
), counts AS (
  SELECT order_date, COUNT(*) AS lines, COUNT(DISTINCT customer_id) AS customers FROM timely GROUP BY order_date
), revenue AS (
  SELECT t.order_date, SUM(m.price) AS revenue FROM timely t JOIN menu m ON t.product_id = m.product_id
  GROUP BY t.order_date
)
SELECT c.order_date, CAST(c.lines AS BIGINT) AS lines, CAST(c.customers AS BIGINT) AS customers,
       CAST(r.revenue AS BIGINT) AS revenue
FROM counts c LEFT JOIN revenue r ON r.order_date = c.order_date
