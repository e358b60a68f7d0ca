-- One-star reviews of late and on-time orders, with a total.
SELECT is_late, count_if(NOT is_one_star) AS not_one_star, count_if(is_one_star) AS one_star, count(*) AS total,
       count_if(is_one_star) / count(*) AS one_star_rate
FROM fact_orders WHERE is_late IS NOT NULL AND is_one_star IS NOT NULL GROUP BY ROLLUP (is_late)
