-- Orders without an item, a payment or a review.
SELECT 'order_items' AS child, count(*) AS orders_without FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM order_items)
UNION ALL SELECT 'order_payments', count(*) FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM order_payments)
UNION ALL SELECT 'order_reviews', count(*) FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM order_reviews)
