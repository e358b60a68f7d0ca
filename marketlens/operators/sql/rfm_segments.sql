-- Recency, frequency and monetary scores of people with delivered orders.
WITH people AS (
  SELECT customer_key, max(purchased_at)::DATE AS last_order_date, count(*) AS frequency, sum(items_value) AS monetary,
         datediff('day', max(purchased_at)::DATE, (SELECT max(purchased_at)::DATE + 1 FROM fact_orders WHERE is_delivered)) AS recency_days
  FROM fact_orders WHERE is_delivered GROUP BY 1
)
SELECT *, ntile(5) OVER (ORDER BY recency_days DESC, customer_key) AS r_score,
       ntile(5) OVER (ORDER BY monetary, customer_key) AS m_score
FROM people
