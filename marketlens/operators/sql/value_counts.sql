-- Frequency and share of each status, score and payment type.
WITH texts AS (
  SELECT 'order_status' AS column_name, lower(trim(order_status, ' ')) AS value FROM shop_orders
  UNION ALL SELECT 'review_score', trim(review_score, ' ') FROM order_reviews
  UNION ALL SELECT 'payment_type', lower(trim(payment_type, ' ')) FROM order_payments
)
SELECT column_name, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share FROM texts GROUP BY 1, 2
