-- Chi-square of lateness against review score.
WITH r AS (SELECT is_late, review_score FROM fact_orders WHERE is_late IS NOT NULL AND review_score IS NOT NULL),
grid AS (
  SELECT l.is_late, s.review_score, (SELECT count(*) FROM r WHERE r.is_late = l.is_late) AS a,
         (SELECT count(*) FROM r WHERE r.review_score = s.review_score) AS b, (SELECT count(*) FROM r) AS n,
         (SELECT count(*) FROM r WHERE r.is_late = l.is_late AND r.review_score = s.review_score) AS o
  FROM (SELECT DISTINCT is_late FROM r) l, (SELECT DISTINCT review_score FROM r) s
)
SELECT any_value(n) AS n, (count(DISTINCT review_score) - 1)::INT AS dof, sum((o - a * b / n) ^ 2 / (a * b / n)) AS chi_square,
       sqrt(sum((o - a * b / n) ^ 2 / (a * b / n)) / any_value(n)) AS cramers_v FROM grid
