-- Invalid distinct purchase feed lines with their delivered text and the first failed check.
WITH firsts AS (
  SELECT batch_id, line_no, received_at, customer_id, order_date, product_id
  FROM purchase_feed
  QUALIFY ROW_NUMBER() OVER (PARTITION BY batch_id, line_no ORDER BY received_at) = 1
), checked AS (
  SELECT *,
         trim(customer_id, ' ' || chr(9) || chr(13) || chr(10)) AS c,
         trim(order_date, ' ' || chr(9) || chr(13) || chr(10)) AS d,
         trim(product_id, ' ' || chr(9) || chr(13) || chr(10)) AS p
  FROM firsts
), reasoned AS (
  SELECT batch_id, line_no, received_at, customer_id, order_date, product_id,
         CASE WHEN c IS NULL OR length(c) = 0 THEN 'customer_id'
              WHEN NOT coalesce(regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
                   OR try_strptime(d, '%Y-%m-%d') IS NULL THEN 'order_date'
              WHEN NOT coalesce(regexp_full_match(p, '[0-9]+'), false) OR try_cast(p AS BIGINT) IS NULL
                   THEN 'product_id'
         END AS reason
  FROM checked
)
SELECT * FROM reasoned WHERE reason IS NOT NULL
