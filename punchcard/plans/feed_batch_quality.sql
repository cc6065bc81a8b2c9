-- Per purchase feed batch: deliveries, stored rows, distinct lines, validity and late valid lines.
WITH stored AS (
  SELECT batch_id, COUNT(DISTINCT received_at) AS deliveries, COUNT(*) AS stored_rows,
         MIN(received_at) AS first_received, MAX(received_at) AS last_received
  FROM purchase_feed GROUP BY batch_id
), firsts AS (
  SELECT batch_id, line_no, customer_id, order_date, product_id
  FROM purchase_feed
  QUALIFY ROW_NUMBER() OVER (PARTITION BY batch_id, line_no ORDER BY received_at) = 1
), checked AS (
  SELECT batch_id, line_no,
         trim(customer_id, ' ' || chr(9) || chr(13) || chr(10)) AS c,
         trim(order_date, ' ' || chr(9) || chr(13) || chr(10)) AS d,
         trim(product_id, ' ' || chr(9) || chr(13) || chr(10)) AS p
  FROM firsts
), judged AS (
  SELECT batch_id, line_no,
         (c IS NOT NULL AND length(c) > 0
          AND coalesce(regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
          AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
          AND coalesce(regexp_full_match(p, '[0-9]+'), false) AND try_cast(p AS BIGINT) IS NOT NULL) AS ok,
         CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS day
  FROM checked
)
SELECT s.batch_id, CAST(s.deliveries AS BIGINT) AS deliveries, CAST(s.stored_rows AS BIGINT) AS stored_rows,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE j.ok) AS BIGINT) AS valid_lines,
       CAST(COUNT(*) FILTER (WHERE NOT j.ok) AS BIGINT) AS invalid_lines,
       CAST(COUNT(*) FILTER (WHERE j.ok AND j.day < CAST(timezone('UTC', s.first_received) AS DATE)) AS BIGINT)
         AS late_lines,
       s.first_received, s.last_received
FROM stored s JOIN judged j ON j.batch_id = s.batch_id
GROUP BY s.batch_id, s.deliveries, s.stored_rows, s.first_received, s.last_received
