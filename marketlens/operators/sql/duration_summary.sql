-- Delivery days of dated orders: medians, tail, longest, and the late share.
WITH d AS (
  SELECT is_late, date_diff('second', purchased_at, delivered_customer_at) / 86400 AS actual,
         date_diff('second', purchased_at, estimated_delivery_at) / 86400 AS promised
  FROM fact_orders WHERE is_late IS NOT NULL
)
SELECT count(*) AS dated_orders, median(actual) AS median_actual_days, median(promised) AS median_promised_days,
       count_if(actual >= 60) AS tail_orders, max(actual) AS max_actual_days, count_if(is_late) / count(*) AS late_share FROM d
