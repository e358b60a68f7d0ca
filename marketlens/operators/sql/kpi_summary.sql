-- Headline measures over the order fact.
SELECT count(*) AS orders, count_if(is_delivered) AS delivered_orders, sum(items_value) FILTER (is_delivered) AS gmv,
       sum(items_value) FILTER (is_delivered) / count_if(is_delivered) AS aov,
       count(DISTINCT customer_key) FILTER (is_delivered) AS customers,
       (SELECT count(*) FROM (SELECT customer_key FROM fact_orders WHERE is_delivered GROUP BY 1 HAVING count(*) > 1)) AS repeat_customers,
       count_if(is_late) AS late_orders, count(is_late) AS orders_with_delivery_date, count_if(is_late) / count(is_late) AS late_share,
       avg(review_score) FILTER (is_delivered) AS avg_review
FROM fact_orders
