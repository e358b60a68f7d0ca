-- Pairs of categories that the same people bought.
WITH names AS (SELECT product_key, min(category_en) AS category FROM dim_product GROUP BY 1),
sold AS (SELECT DISTINCT customer_key, order_id, category FROM fact_order_items JOIN names USING (product_key)
         WHERE is_delivered AND category <> 'unknown'),
bought AS (SELECT DISTINCT customer_key, category FROM sold), people AS (SELECT category, count(*) AS n FROM bought GROUP BY 1),
orders AS (SELECT a.category AS a, b.category AS b, count(*) AS n FROM sold a JOIN sold b USING (order_id) WHERE a.category < b.category GROUP BY 1, 2),
pairs AS (SELECT a.category AS a, b.category AS b, count(*) AS n FROM bought a JOIN bought b USING (customer_key) WHERE a.category < b.category GROUP BY 1, 2)
SELECT pairs.a AS category_a, pairs.b AS category_b, pa.n AS people_a, pb.n AS people_b, pairs.n AS people_both,
       coalesce(orders.n, 0) AS orders_both, pairs.n * (SELECT count(DISTINCT customer_key) FROM bought) / (pa.n * pb.n) AS lift
FROM pairs JOIN people pa ON pa.category = pairs.a JOIN people pb ON pb.category = pairs.b
LEFT JOIN orders ON orders.a = pairs.a AND orders.b = pairs.b
