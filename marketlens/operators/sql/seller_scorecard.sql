-- Sellers with 20 or more delivered orders, and their late deciles.
WITH sales AS (
  SELECT seller_key, order_id, sum(price) AS gmv, any_value(f.is_late) AS is_late, any_value(f.review_score) AS review_score,
         any_value(delivery_days) AS delivery_days
  FROM fact_order_items i JOIN fact_orders f USING (order_id) WHERE f.is_delivered GROUP BY ALL
), sellers AS (
  SELECT seller_key, count(*) AS orders, sum(gmv) AS gmv, count_if(is_late) AS late_orders, count_if(is_late) / count(is_late) AS late_rate,
         avg(review_score) AS avg_review, count_if(review_score = 1) / count(review_score) AS one_star_rate,
         avg(delivery_days) AS avg_delivery_days
  FROM sales GROUP BY 1 HAVING count(*) >= 20
)
SELECT *, percent_rank() OVER (ORDER BY gmv) AS gmv_percent_rank, ntile(10) OVER (ORDER BY late_rate, seller_key) AS late_decile,
       median(late_rate) OVER () AS median_seller_late_rate
FROM sellers
