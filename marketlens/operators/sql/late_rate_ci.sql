-- Late rate of dated orders, overall and per region.
SELECT coalesce(customer_region, 'ALL') AS customer_region, count(*) AS n, count_if(is_late) AS late, count_if(is_late) / count(*) AS rate
FROM fact_orders WHERE is_late IS NOT NULL GROUP BY ROLLUP (customer_region)
