-- Traffic of the experiment window by month.
SELECT date_trunc('month', purchased_at)::DATE AS month_start, count(*) AS dated, count_if(is_late) AS late,
       count_if(is_late AND review_score IS NOT NULL) AS late_reviewed, count_if(is_late AND review_score = 1) AS late_one_star,
       count_if(is_late) / count(*) AS late_share,
       count_if(is_late AND review_score = 1) / nullif(count_if(is_late AND review_score IS NOT NULL), 0) AS one_star_rate
FROM fact_orders WHERE is_late IS NOT NULL AND purchased_at >= '2018-01-01' AND purchased_at < '2018-09-01' GROUP BY 1
