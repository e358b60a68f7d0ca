-- Categories without a translation, and their products.
SELECT lower(trim(product_category_name, ' ')) AS category_pt, count(*) AS products FROM products
WHERE trim(product_category_name, ' ') <> '' AND lower(trim(product_category_name, ' ')) NOT IN (
  SELECT lower(trim(product_category_name, ' ')) FROM category_translation) GROUP BY 1
