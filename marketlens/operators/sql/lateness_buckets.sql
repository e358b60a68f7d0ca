-- Dated orders by how late they came.
SELECT order_id, days_late, CASE WHEN days_late <= -7 THEN '<=-7' WHEN days_late <= 0 THEN '-6..0' WHEN days_late <= 3 THEN '1-3'
       WHEN days_late <= 7 THEN '4-7' WHEN days_late <= 14 THEN '8-14' ELSE '15+' END AS bucket,
       1 + (days_late > -7)::INT + (days_late > 0)::INT + (days_late > 3)::INT + (days_late > 7)::INT + (days_late > 14)::INT AS bucket_no
FROM fact_orders WHERE is_late IS NOT NULL
