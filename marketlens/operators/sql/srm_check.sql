-- Arm sizes of ten assignments by MD5.
WITH units AS (SELECT DISTINCT customer_key FROM fact_orders),
c AS (SELECT e::INT AS experiment, count_if(instr('02468ace', right(md5(e || ':' || customer_key), 1)) > 0) AS n_a, count(*) AS n
      FROM units, range(1, 11) t(e) GROUP BY 1)
SELECT experiment, n_a, n - n_a AS n_b, (2 * n_a - n) ^ 2 / n AS chi_square FROM c
