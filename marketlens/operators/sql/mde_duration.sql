-- Units and months needed to find each drop in the one-star rate.
WITH late AS (
  SELECT *, review_score = 1 AS one, purchased_at >= '2018-01-01' AND purchased_at < '2018-09-01' AS inside,
         date_trunc('month', purchased_at)::DATE AS month
  FROM (SELECT *, customer_region AS region FROM fact_orders UNION ALL SELECT *, 'ALL' FROM fact_orders)
  WHERE is_late AND review_score IS NOT NULL
), months AS (SELECT region, month, count(*) AS n FROM late WHERE inside GROUP BY 1, 2),
traffic AS (SELECT region, avg(n) AS monthly_mean, first(month ORDER BY n, month) AS min_month, min(n) AS min_count,
                   first(month ORDER BY n DESC, month) AS max_month, max(n) AS max_count FROM months GROUP BY 1),
rates AS (SELECT region, count_if(one) / count(*) AS rate_all, count_if(one AND inside) / nullif(count_if(inside), 0) AS rate_window FROM late GROUP BY 1),
sized AS (SELECT region, e::INT AS mde_pp, monthly_mean, rate_window AS p0, rate_window - e / 100 AS p1
          FROM rates LEFT JOIN traffic USING (region), unnest([3, 4, 5, 6, 7, 8, 10]) t(e)),
n AS (SELECT *, CASE WHEN p1 >= 0 THEN ceil(2 * (1.959964 + 0.841621) ^ 2 / (2 * asin(sqrt(p0)) - 2 * asin(sqrt(greatest(p1, 0)))) ^ 2)::BIGINT END AS n_per_arm FROM sized)
SELECT region AS customer_region, mde_pp, CASE WHEN p1 >= 0 THEN p1 END AS p1, n_per_arm, 2 * n_per_arm AS total_units,
       2 * n_per_arm / monthly_mean AS months FROM n
