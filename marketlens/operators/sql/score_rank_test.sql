-- Pairs of a late and an on-time order in which the late one scores higher; ties count by half.
WITH r AS (SELECT is_late, review_score AS s FROM fact_orders WHERE is_late IS NOT NULL AND review_score IS NOT NULL)
SELECT (SELECT count(*) FROM r WHERE is_late) AS n1, (SELECT count(*) FROM r WHERE NOT is_late) AS n2,
       sum(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END)::DOUBLE AS u,
       (SELECT median(s) FROM r WHERE is_late) AS median_late, (SELECT median(s) FROM r WHERE NOT is_late) AS median_on_time,
       2 * avg(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END) - 1 AS rank_biserial
FROM r a, r b WHERE a.is_late AND NOT b.is_late
