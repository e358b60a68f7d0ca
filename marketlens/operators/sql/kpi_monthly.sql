-- Monthly figures and their growth over the order fact.
WITH months AS (
  SELECT strftime(purchased_at, '%Y-%m') AS year_month, count(*) AS orders, sum(items_value) FILTER (is_delivered) AS gmv,
         count(DISTINCT customer_key) FILTER (is_delivered) AS customers,
         count_if(NOT is_late) / count(is_late) AS on_time_rate,
         sum(freight_value) FILTER (is_delivered) / sum(items_value + freight_value) FILTER (is_delivered) AS freight_share
  FROM fact_orders WHERE purchased_at >= '2017-01-01' AND purchased_at < '2018-09-01' GROUP BY 1
)
SELECT *, gmv / lag(gmv) OVER (ORDER BY year_month) - 1 AS gmv_mom,
       orders / lag(orders, 12) OVER (ORDER BY year_month) - 1 AS orders_yoy
FROM months
