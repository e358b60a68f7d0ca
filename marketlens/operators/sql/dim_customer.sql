-- People who ordered, with the place of their latest order.
SELECT trim(customer_unique_id, ' ') AS customer_key, count(*) AS orders_count,
       count_if(lower(trim(order_status, ' ')) = 'delivered') AS delivered_orders_count,
       min(order_purchase_timestamp::TIMESTAMP)::DATE AS first_order_date, max(order_purchase_timestamp::TIMESTAMP)::DATE AS last_order_date,
       first(trim(customer_zip_code_prefix, ' ') ORDER BY order_purchase_timestamp::TIMESTAMP DESC, order_id) AS zip_prefix
FROM order_customers JOIN shop_orders USING (customer_id) GROUP BY 1
