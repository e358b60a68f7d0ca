-- Orders with several reviews or sellers, and the highest item number.
SELECT (SELECT count(*) FROM (SELECT 1 FROM order_reviews GROUP BY order_id HAVING count(*) > 1)) AS orders_multi_review,
       (SELECT count(*) FROM (SELECT 1 FROM order_items GROUP BY order_id HAVING count(DISTINCT seller_id) > 1)) AS orders_multi_seller,
       (SELECT max(order_item_id::INT) FROM order_items) AS max_item_number
