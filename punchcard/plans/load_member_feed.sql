-- Valid distinct enrollment feed lines (earliest delivery), trimmed and converted.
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
