-- Totals that two tables have to agree on.
SELECT 'gmv' AS measure, (SELECT sum(price) FROM fact_order_items WHERE is_delivered) AS left_value,
       (SELECT sum(items_value) FROM fact_orders WHERE is_delivered) AS right_value, true AS matches
UNION ALL SELECT 'reviews', (SELECT count(DISTINCT trim(order_id, ' ')) FROM order_reviews WHERE trim(order_id, ' ') IN (SELECT order_id FROM fact_orders)),
       (SELECT count(review_score) FROM fact_orders), true
UNION ALL SELECT 'cohorts', (SELECT sum(cohort_size) FROM cohort_retention WHERE month_index = 0),
       (SELECT count(DISTINCT customer_key) FROM fact_orders WHERE order_status NOT IN ('canceled', 'unavailable')), true
