-- Type, rows, non-null and distinct values of every column of the three history tables.
SELECT 'purchases' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, count(*) AS row_count,
       count(customer_id) AS filled, count(DISTINCT customer_id) AS distinct_values FROM purchases
UNION ALL SELECT 'purchases', 'order_date', 'date', count(*), count(order_date), count(DISTINCT order_date) FROM purchases
UNION ALL SELECT 'purchases', 'product_id', 'bigint', count(*), count(product_id), count(DISTINCT product_id) FROM purchases
UNION ALL SELECT 'menu', 'product_id', 'bigint', count(*), count(product_id), count(DISTINCT product_id) FROM menu
UNION ALL SELECT 'menu', 'product_name', 'string', count(*), count(product_name), count(DISTINCT product_name) FROM menu
UNION ALL SELECT 'menu', 'price', 'int', count(*), count(price), count(DISTINCT price) FROM menu
UNION ALL SELECT 'members', 'customer_id', 'string', count(*), count(customer_id), count(DISTINCT customer_id) FROM members
UNION ALL SELECT 'members', 'join_date', 'date', count(*), count(join_date), count(DISTINCT join_date) FROM members
