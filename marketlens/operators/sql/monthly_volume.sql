-- Orders of every month between the first and last purchase.
WITH placed AS (SELECT date_trunc('month', order_purchase_timestamp::TIMESTAMP)::DATE AS m FROM shop_orders),
     months AS (SELECT unnest(range(min(m), max(m) + INTERVAL 1 DAY, INTERVAL 1 MONTH))::DATE AS month_start FROM placed)
SELECT month_start, count(m) AS orders,
       CASE WHEN month_start < '2017-01-01' THEN 'before' WHEN month_start > '2018-08-01' THEN 'after' ELSE 'in' END AS period
FROM months LEFT JOIN placed ON m = month_start GROUP BY 1
