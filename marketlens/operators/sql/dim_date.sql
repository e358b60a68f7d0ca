-- The planned calendar.
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS date_day, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month, monthname(d) AS month_name, strftime(d, '%Y-%m') AS year_month,
       date_trunc('month', d)::DATE AS month_start, weekofyear(d)::INT AS iso_week, isodow(d)::INT AS iso_weekday,
       dayname(d) AS weekday_name, isodow(d) > 5 AS is_weekend
FROM range(TIMESTAMP '2016-09-01', TIMESTAMP '2019-01-01', INTERVAL 1 DAY) t(d)
