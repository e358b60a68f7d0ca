-- Control against treatment in the experiment window, without p-values.
WITH o AS (SELECT *, instr('13579bdf', right(md5('1:' || customer_key), 1)) > 0 AS t FROM fact_orders
           WHERE purchased_at >= '2018-01-01' AND purchased_at < '2018-09-01'),
long AS (
  SELECT 'late_one_star' AS metric, t, (review_score = 1)::INT AS v FROM o WHERE is_late AND review_score IS NOT NULL
  UNION ALL SELECT 'late_score', t, review_score FROM o WHERE is_late AND review_score IS NOT NULL
  UNION ALL SELECT 'late_reviewed', t, (review_score IS NOT NULL)::INT FROM o WHERE is_late
  UNION ALL SELECT 'on_time_score', t, review_score FROM o WHERE NOT is_late AND review_score IS NOT NULL
  UNION ALL SELECT 'canceled', t, (order_status = 'canceled')::INT FROM o
)
SELECT metric, count_if(NOT t) AS n_control, count_if(t) AS n_treatment, avg(v) FILTER (NOT t) AS value_control,
       avg(v) FILTER (t) AS value_treatment, avg(v) FILTER (t) - avg(v) FILTER (NOT t) AS difference FROM long GROUP BY 1
UNION ALL SELECT 'assigned', c, d, c / (c + d), d / (c + d), (d - c) / (c + d)
FROM (SELECT count(DISTINCT customer_key) FILTER (NOT t) AS c, count(DISTINCT customer_key) FILTER (t) AS d FROM o)
