-- Sellers with their region and the day of their first sale.
SELECT trim(seller_id, ' ') AS seller_key, upper(trim(seller_state, ' ')) AS state, region, first_sale_date
FROM sellers LEFT JOIN state_region r ON r.state = upper(trim(seller_state, ' '))
LEFT JOIN (SELECT seller_id, min(order_purchase_timestamp::TIMESTAMP)::DATE AS first_sale_date
           FROM order_items JOIN shop_orders USING (order_id) GROUP BY 1) USING (seller_id)
