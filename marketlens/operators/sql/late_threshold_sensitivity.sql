-- One-star rates of orders more than a day late against all others.
WITH c AS (
  SELECT count(*) AS n, count_if(days_late > 1) AS n1, count_if(days_late > 1 AND review_score = 1) AS x1,
         count_if(days_late <= 1) AS n2, count_if(days_late <= 1 AND review_score = 1) AS x2
  FROM fact_orders WHERE is_late IS NOT NULL AND review_score IS NOT NULL
)
SELECT 1 AS cut, n1 / n AS exposed_share, x1, n1, x2, n2, x1 / n1 AS p1, x2 / n2 AS p2,
       (x1 / n1 - x2 / n2) / sqrt((x1 + x2) / n * (1 - (x1 + x2) / n) * (1 / n1 + 1 / n2)) AS z,
       (x1 / n1) / (x2 / n2) AS risk_ratio, x1 * (n2 - x2) / (x2 * (n1 - x1)) AS odds_ratio FROM c
