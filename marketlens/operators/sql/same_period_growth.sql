-- Orders from January to August of each year, and growth on the year before.
SELECT year(purchased_at) AS year, count(*) AS orders, lag(count(*)) OVER (ORDER BY year(purchased_at)) AS prior_orders,
       count(*) / lag(count(*)) OVER (ORDER BY year(purchased_at)) - 1 AS growth
FROM fact_orders WHERE month(purchased_at) <= 8 GROUP BY 1
