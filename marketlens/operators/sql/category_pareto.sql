-- Delivered sales per category, with the class from the running share before it.
WITH sales AS (
  SELECT category_en, count(*) AS items, count(DISTINCT order_id) AS orders, sum(price) AS gmv
  FROM fact_order_items JOIN dim_product USING (product_key) WHERE is_delivered AND category_en <> 'unknown' GROUP BY 1
), running AS (
  SELECT *, sum(gmv) OVER (ORDER BY gmv DESC, category_en) AS upto, sum(gmv) OVER () AS total FROM sales
)
SELECT category_en, items, orders, gmv, rank() OVER (ORDER BY gmv DESC) AS gmv_rank, gmv / total AS gmv_share, upto / total AS cum_share,
       CASE WHEN upto - gmv < 0.80 * total THEN 'A' WHEN upto - gmv < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM running
