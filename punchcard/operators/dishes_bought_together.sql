-- Pairs of products on one visit, with the lift over buying them independently.
WITH items AS (
  SELECT DISTINCT customer_id, order_date, product_id FROM purchases
  WHERE customer_id <> 'WALKIN' AND order_date IS NOT NULL AND product_id IS NOT NULL
), alone AS (SELECT product_id, count(*) AS visits FROM items GROUP BY 1
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS visits_together
  FROM items a JOIN items b USING (customer_id, order_date) WHERE a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, visits_together, a.visits AS visits_a, b.visits AS visits_b,
       visits_together::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT customer_id, order_date FROM items))
       / (a.visits::DOUBLE * b.visits) AS lift
FROM pairs JOIN alone a ON a.product_id = product_a JOIN alone b ON b.product_id = product_b
