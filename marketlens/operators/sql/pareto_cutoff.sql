-- Categories in the A class, and all.
SELECT count_if(abc_class = 'A') AS class_a_categories, count(*) AS categories FROM category_pareto
