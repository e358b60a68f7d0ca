-- Distinct values of every raw column; NULLs are none.
WITH texts AS (
  SELECT 'shop_orders' AS table_name, * FROM (UNPIVOT shop_orders ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'order_customers' AS table_name, * FROM (UNPIVOT order_customers ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'order_items' AS table_name, * FROM (UNPIVOT order_items ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'order_payments' AS table_name, * FROM (UNPIVOT order_payments ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'order_reviews' AS table_name, * FROM (UNPIVOT order_reviews ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'products' AS table_name, * FROM (UNPIVOT products ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'sellers' AS table_name, * FROM (UNPIVOT sellers ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'geolocation' AS table_name, * FROM (UNPIVOT geolocation ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'category_translation' AS table_name, * FROM (UNPIVOT category_translation ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'category_patch' AS table_name, * FROM (UNPIVOT category_patch ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'state_region' AS table_name, * FROM (UNPIVOT state_region ON COLUMNS(*) INTO NAME column_name VALUE value)
), sizes AS (
  SELECT 'shop_orders' AS table_name, count(*) AS n FROM shop_orders
  UNION ALL SELECT 'order_customers' AS table_name, count(*) AS n FROM order_customers
  UNION ALL SELECT 'order_items' AS table_name, count(*) AS n FROM order_items
  UNION ALL SELECT 'order_payments' AS table_name, count(*) AS n FROM order_payments
  UNION ALL SELECT 'order_reviews' AS table_name, count(*) AS n FROM order_reviews
  UNION ALL SELECT 'products' AS table_name, count(*) AS n FROM products
  UNION ALL SELECT 'sellers' AS table_name, count(*) AS n FROM sellers
  UNION ALL SELECT 'geolocation' AS table_name, count(*) AS n FROM geolocation
  UNION ALL SELECT 'category_translation' AS table_name, count(*) AS n FROM category_translation
  UNION ALL SELECT 'category_patch' AS table_name, count(*) AS n FROM category_patch
  UNION ALL SELECT 'state_region' AS table_name, count(*) AS n FROM state_region
)
SELECT table_name, column_name, count(DISTINCT value) AS distinct_values, any_value(n) AS rows, count(DISTINCT value) = any_value(n) AS is_unique
FROM texts JOIN sizes USING (table_name) GROUP BY 1, 2
