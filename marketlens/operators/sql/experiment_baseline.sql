-- One-star rate of late reviewed orders and their monthly traffic, per region and overall.
WITH late AS (
  SELECT *, review_score = 1 AS one, purchased_at >= '2018-01-01' AND purchased_at < '2018-09-01' AS inside,
         date_trunc('month', purchased_at)::DATE AS month
  FROM (SELECT *, customer_region AS region FROM fact_orders UNION ALL SELECT *, 'ALL' FROM fact_orders)
  WHERE is_late AND review_score IS NOT NULL
), months AS (SELECT region, month, count(*) AS n FROM late WHERE inside GROUP BY 1, 2),
traffic AS (SELECT region, avg(n) AS monthly_mean, first(month ORDER BY n, month) AS min_month, min(n) AS min_count,
                   first(month ORDER BY n DESC, month) AS max_month, max(n) AS max_count FROM months GROUP BY 1),
rates AS (SELECT region, count_if(one) / count(*) AS rate_all, count_if(one AND inside) / nullif(count_if(inside), 0) AS rate_window FROM late GROUP BY 1)
SELECT region AS customer_region, rate_all, rate_window, monthly_mean, min_month, min_count, max_month, max_count
FROM rates LEFT JOIN traffic USING (region)
