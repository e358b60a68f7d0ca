-- The smallest shift of each state's promises that leaves it late no more often than all orders, by trial.
WITH dated AS (FROM fact_orders WHERE is_late IS NOT NULL), total AS (SELECT count(*) AS n, count_if(is_late) AS late FROM dated),
tried AS (SELECT customer_state, s, count_if(days_late > s) AS late, count(*) AS n FROM dated, range(-400, 400) t(s) GROUP BY 1, 2),
best AS (SELECT customer_state, min(s)::INT AS shift_days, arg_min(tried.late / tried.n, s) AS new_late_rate
         FROM tried, total WHERE tried.late * total.n <= total.late * tried.n GROUP BY 1)
SELECT customer_state, count(*) AS orders, count_if(is_late) / count(*) AS late_rate, avg(promised_days) AS avg_promised_days,
       any_value(shift_days) AS shift_days, any_value(new_late_rate) AS new_late_rate FROM dated JOIN best USING (customer_state) GROUP BY 1
