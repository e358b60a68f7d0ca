-- Values that occur more than once, and the rows beyond their first.
WITH counts AS (
  SELECT 'review_id' AS check_name, count(*) AS n FROM order_reviews GROUP BY review_id
  UNION ALL SELECT 'review_order_pair', count(*) FROM order_reviews GROUP BY review_id, order_id
  UNION ALL SELECT 'geolocation_row', count(*) FROM geolocation GROUP BY geolocation_zip_code_prefix, geolocation_lat,
    geolocation_lng, geolocation_city, geolocation_state
)
SELECT check_name, count_if(n > 1) AS repeated_values, (sum(n) - count(*))::BIGINT AS surplus_rows FROM counts GROUP BY 1
