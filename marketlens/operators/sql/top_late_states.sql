-- The states with the highest late rates.
SELECT customer_state, count_if(is_late) / count(is_late) AS late_rate, (SELECT count_if(is_late) / count(is_late) FROM fact_orders) AS overall_late_share
FROM fact_orders WHERE is_delivered GROUP BY 1 ORDER BY late_rate DESC NULLS LAST, customer_state LIMIT 5
