-- Earliest and latest value of every staged time.
WITH times AS (
  SELECT 'shop_orders' AS table_name, 'purchased_at' AS column_name, order_purchase_timestamp AS t FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'approved_at', order_approved_at FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'delivered_carrier_at', order_delivered_carrier_date FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'delivered_customer_at', order_delivered_customer_date FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'estimated_delivery_at', order_estimated_delivery_date FROM shop_orders
  UNION ALL SELECT 'order_items', 'shipping_limit_at', shipping_limit_date FROM order_items
  UNION ALL SELECT 'order_reviews', 'review_created_at', review_creation_date FROM order_reviews
  UNION ALL SELECT 'order_reviews', 'review_answered_at', review_answer_timestamp FROM order_reviews
), typed AS (SELECT table_name, column_name, nullif(trim(t, ' '), '')::TIMESTAMP AS t FROM times)
SELECT table_name, column_name, min(t) AS min_value, max(t) AS max_value FROM typed GROUP BY 1, 2
