-- Raw columns with NULLs.
WITH texts AS (
  SELECT 'shop_orders' AS table_name, * FROM (FROM shop_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
  UNION ALL SELECT 'order_customers' AS table_name, * FROM (FROM order_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
  UNION ALL SELECT 'order_items' AS table_name, * FROM (FROM order_items UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
  UNION ALL SELECT 'order_payments' AS table_name, * FROM (FROM order_payments UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
  UNION ALL SELECT 'order_reviews' AS table_name, * FROM (FROM order_reviews UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
  UNION ALL SELECT 'products' AS table_name, * FROM (FROM products UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
  UNION ALL SELECT 'sellers' AS table_name, * FROM (FROM sellers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
  UNION ALL SELECT 'geolocation' AS table_name, * FROM (FROM geolocation UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
  UNION ALL SELECT 'category_translation' AS table_name, * FROM (FROM category_translation UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
  UNION ALL SELECT 'category_patch' AS table_name, * FROM (FROM category_patch UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
  UNION ALL SELECT 'state_region' AS table_name, * FROM (FROM state_region UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
)
SELECT table_name, column_name, count_if(value IS NULL) AS nulls, count(*) AS rows, round(100 * count_if(value IS NULL) / count(*), 2) AS null_pct
FROM texts GROUP BY 1, 2 HAVING nulls > 0
