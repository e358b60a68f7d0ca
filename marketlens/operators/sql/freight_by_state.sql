-- Delivery figures per customer state.
SELECT customer_state, customer_region, count(*) AS orders, sum(items_value) AS gmv, sum(freight_value) AS freight,
       sum(freight_value) / sum(items_value + freight_value) AS freight_share, count_if(is_late) / count(is_late) AS late_rate,
       avg(delivery_days) AS avg_delivery_days, avg(promised_days) FILTER (delivery_days IS NOT NULL) AS avg_promised_days,
       avg(review_score) AS avg_review
FROM fact_orders WHERE is_delivered GROUP BY ALL
