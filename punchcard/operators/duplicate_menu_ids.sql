-- Menu ids on two or more rows with their price range and sorted distinct names.
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS menu_rows, CAST(COUNT(DISTINCT price) AS BIGINT) AS distinct_prices,
       MIN(price) AS min_price, MAX(price) AS max_price,
       list_sort(list_distinct(list(product_name) FILTER (WHERE product_name IS NOT NULL))) AS names
FROM menu WHERE product_id IS NOT NULL
GROUP BY product_id HAVING COUNT(*) >= 2
