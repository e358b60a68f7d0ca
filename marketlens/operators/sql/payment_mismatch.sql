-- Orders with items whose payments are more than one unit off.
SELECT order_id, items_value + freight_value AS order_value, payment_value FROM fact_orders
WHERE items_count > 0 AND abs(coalesce(payment_value, 0) - items_value - freight_value) > 1
