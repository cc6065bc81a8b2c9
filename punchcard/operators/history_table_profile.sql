-- Row count, nulls, distinct values and text range of every column of the three tables.
SELECT 'purchases' AS table_name, 'customer_id' AS column_name, COUNT(*) AS rows_total, COUNT(*) - COUNT(customer_id) AS nulls,
       COUNT(DISTINCT customer_id) AS distinct_values, MIN(customer_id) AS min_value, MAX(customer_id) AS max_value FROM purchases
UNION ALL
SELECT 'purchases', 'order_date', COUNT(*), COUNT(*) - COUNT(order_date), COUNT(DISTINCT order_date),
       CAST(MIN(order_date) AS VARCHAR), CAST(MAX(order_date) AS VARCHAR) FROM purchases
UNION ALL
SELECT 'purchases', 'product_id', COUNT(*), COUNT(*) - COUNT(product_id), COUNT(DISTINCT product_id),
       CAST(MIN(product_id) AS VARCHAR), CAST(MAX(product_id) AS VARCHAR) FROM purchases
UNION ALL
SELECT 'menu', 'product_id', COUNT(*), COUNT(*) - COUNT(product_id), COUNT(DISTINCT product_id),
       CAST(MIN(product_id) AS VARCHAR), CAST(MAX(product_id) AS VARCHAR) FROM menu
UNION ALL
SELECT 'menu', 'product_name', COUNT(*), COUNT(*) - COUNT(product_name), COUNT(DISTINCT product_name),
       MIN(product_name), MAX(product_name) FROM menu
UNION ALL
SELECT 'menu', 'price', COUNT(*), COUNT(*) - COUNT(price), COUNT(DISTINCT price),
       CAST(MIN(price) AS VARCHAR), CAST(MAX(price) AS VARCHAR) FROM menu
UNION ALL
SELECT 'members', 'customer_id', COUNT(*), COUNT(*) - COUNT(customer_id), COUNT(DISTINCT customer_id),
       MIN(customer_id), MAX(customer_id) FROM members
UNION ALL
SELECT 'members', 'join_date', COUNT(*), COUNT(*) - COUNT(join_date), COUNT(DISTINCT join_date),
       CAST(MIN(join_date) AS VARCHAR), CAST(MAX(join_date) AS VARCHAR) FROM members
