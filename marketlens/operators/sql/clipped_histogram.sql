-- Delivery days in bins of a day; the last bin takes all from 59 days on.
WITH days AS (
  SELECT unnest([{'measure': 'actual', 'd': date_diff('second', purchased_at, delivered_customer_at) / 86400},
                 {'measure': 'promised', 'd': date_diff('second', purchased_at, estimated_delivery_at) / 86400}], recursive := true)
  FROM fact_orders WHERE is_late IS NOT NULL
)
SELECT measure, least(floor(d), 59)::INT AS bin, count(*) AS n FROM days WHERE d >= 0 GROUP BY 1, 2
