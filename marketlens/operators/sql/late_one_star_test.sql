-- One-star rates of late and on-time orders per region: difference by Newcombe, ratios with log-Wald limits.
WITH c AS (
  SELECT coalesce(customer_region, 'ALL') AS customer_region, count_if(is_late) AS n1, count_if(is_late AND review_score = 1) AS x1,
         count_if(NOT is_late) AS n2, count_if(NOT is_late AND review_score = 1) AS x2
  FROM fact_orders WHERE is_late IS NOT NULL AND review_score IS NOT NULL GROUP BY ROLLUP (customer_region)
), p AS (SELECT *, x1 / nullif(n1, 0) AS p1, x2 / nullif(n2, 0) AS p2, 1.959964 AS z, 1.959964 ^ 2 AS zz FROM c
), w AS (
  SELECT *, (p1 + zz / (2 * n1)) / (1 + zz / n1) AS m1, sqrt(zz * (p1 * (1 - p1) / n1 + zz / (4 * n1 * n1))) / (1 + zz / n1) AS r1,
         (p2 + zz / (2 * n2)) / (1 + zz / n2) AS m2, sqrt(zz * (p2 * (1 - p2) / n2 + zz / (4 * n2 * n2))) / (1 + zz / n2) AS r2 FROM p
)
SELECT customer_region, x1, n1, x2, n2, p1, p2, p1 - p2 AS diff,
       p1 - p2 - sqrt((p1 - m1 + r1) ^ 2 + (m2 + r2 - p2) ^ 2) AS diff_low,
       p1 - p2 + sqrt((m1 + r1 - p1) ^ 2 + (p2 - m2 + r2) ^ 2) AS diff_high,
       CASE WHEN x2 > 0 THEN p1 / p2 END AS risk_ratio,
       CASE WHEN x1 > 0 AND x2 > 0 THEN p1 / p2 * exp(-z * sqrt(1 / x1 - 1 / n1 + 1 / x2 - 1 / n2)) END AS rr_low FROM w
