-- One-star rate by lateness bucket with its Wilson interval; empty buckets stay.
WITH b AS (
  SELECT 1 + (days_late > -7)::INT + (days_late > 0)::INT + (days_late > 3)::INT + (days_late > 7)::INT + (days_late > 14)::INT
         AS bucket_no, review_score FROM fact_orders WHERE is_late IS NOT NULL AND review_score IS NOT NULL
), c AS (
  SELECT bucket_no::INT AS bucket_no, count(review_score) AS n, count_if(review_score = 1) AS x, avg(review_score) AS mean_score
  FROM range(1, 7) r(bucket_no) LEFT JOIN b USING (bucket_no) GROUP BY 1
), p AS (SELECT *, x / nullif(n, 0) AS rate, 1.959964 ^ 2 AS zz FROM c)
SELECT bucket_no, n AS orders, x AS one_star, rate, mean_score,
       (rate + zz / (2 * n) - sqrt(zz * (rate * (1 - rate) / n + zz / (4 * n * n)))) / (1 + zz / n) AS ci_low,
       (rate + zz / (2 * n) + sqrt(zz * (rate * (1 - rate) / n + zz / (4 * n * n)))) / (1 + zz / n) AS ci_high FROM p
