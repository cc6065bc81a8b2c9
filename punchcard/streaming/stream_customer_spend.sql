-- Lines and priced spend per customer over the valid distinct feed lines.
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
SELECT l.customer_id, CAST(COUNT(DISTINCT (l.batch_id, l.line_no)) AS BIGINT) AS lines, CAST(SUM(m.price) AS BIGINT) AS spend
FROM lines l LEFT JOIN menu m ON l.product_id = m.product_id
GROUP BY l.customer_id
