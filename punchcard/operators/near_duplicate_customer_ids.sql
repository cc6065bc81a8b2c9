-- Stored ids whose trimmed, upper-cased form equals that of another stored id.
WITH ids AS (
  SELECT customer_id, bool_or(p) AS in_purchases, bool_or(m) AS in_members
  FROM (SELECT customer_id, true AS p, false AS m FROM purchases WHERE customer_id IS NOT NULL
        UNION ALL
        SELECT customer_id, false, true FROM members WHERE customer_id IS NOT NULL)
  GROUP BY customer_id
), normed AS (
  SELECT *, upper(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS normalized FROM ids
)
SELECT customer_id, normalized, in_purchases, in_members
FROM normed
QUALIFY COUNT(*) OVER (PARTITION BY normalized) >= 2
