-- People of each first month who are active in each later one.
WITH active AS (
  SELECT DISTINCT customer_key, date_trunc('month', purchased_at)::DATE AS month FROM fact_orders
  WHERE order_status NOT IN ('canceled', 'unavailable')
), joined AS (SELECT *, min(month) OVER (PARTITION BY customer_key) AS cohort_month FROM active)
SELECT cohort_month, datediff('month', cohort_month, month) AS month_index, count(*) AS active_customers,
       100 * count(*) / first_value(count(*)) OVER (PARTITION BY cohort_month ORDER BY month) AS retention_pct
FROM joined GROUP BY cohort_month, month
