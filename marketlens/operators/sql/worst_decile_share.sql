-- The worst late decile of sellers and its share of all and of late seller-orders.
WITH pairs AS (SELECT DISTINCT seller_key, order_id, is_late FROM fact_order_items WHERE is_delivered),
     worst AS (SELECT seller_key FROM seller_scorecard WHERE late_decile = 10)
SELECT (SELECT count(*) FROM worst) AS sellers, count_if(seller_key IN (FROM worst)) AS their_orders, count(*) AS all_orders,
       count_if(seller_key IN (FROM worst)) / count(*) AS order_share,
       count_if(is_late AND seller_key IN (FROM worst)) AS their_late, count_if(is_late) AS all_late,
       count_if(is_late AND seller_key IN (FROM worst)) / nullif(count_if(is_late), 0) AS late_share
FROM pairs
