-- Invalid distinct enrollment feed lines with their delivered text and the first failed check.
WITH firsts AS (
  SELECT batch_id, line_no, received_at, customer_id, join_date
  FROM member_feed
  QUALIFY ROW_NUMBER() OVER (PARTITION BY batch_id, line_no ORDER BY received_at) = 1
), checked AS (
  SELECT *,
         trim(customer_id, ' ' || chr(9) || chr(13) || chr(10)) AS c,
         trim(join_date, ' ' || chr(9) || chr(13) || chr(10)) AS d
  FROM firsts
)
SELECT batch_id, line_no, received_at, customer_id, join_date,
       CASE WHEN c IS NULL OR length(c) = 0 THEN 'customer_id' ELSE 'join_date' END AS reason
FROM checked
WHERE c IS NULL OR length(c) = 0
   OR NOT coalesce(regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
   OR try_strptime(d, '%Y-%m-%d') IS NULL
