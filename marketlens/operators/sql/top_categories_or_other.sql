-- The fifteen most frequent categories of orders' dearest items; the rest is 'other'.
WITH top AS (
  SELECT order_id, coalesce(category_en, 'unknown') AS top_category FROM fact_order_items LEFT JOIN dim_product USING (product_key)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY price DESC, order_item_id) = 1
), study AS (SELECT order_id, top_category FROM fact_orders LEFT JOIN top USING (order_id) WHERE is_late IS NOT NULL),
kept AS (SELECT top_category FROM study WHERE top_category IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 15)
SELECT order_id, top_category, CASE WHEN top_category IN (FROM kept) THEN top_category ELSE 'other' END AS category_group FROM study
