-- Products with their English category from the translations and the patch.
WITH names AS (
  SELECT lower(trim(product_category_name, ' ')) AS pt, lower(trim(product_category_name_english, ' ')) AS en
  FROM (FROM category_translation UNION ALL FROM category_patch)
), typed AS (
  SELECT *, coalesce(nullif(lower(trim(product_category_name, ' ')), ''), 'unknown') AS category_pt FROM products
)
SELECT trim(product_id, ' ') AS product_id, category_pt,
       CASE category_pt WHEN 'unknown' THEN 'unknown' ELSE en END AS category_en,
       nullif(trim(product_name_lenght, ' '), '')::INT AS name_length,
       nullif(trim(product_description_lenght, ' '), '')::INT AS description_length,
       nullif(trim(product_photos_qty, ' '), '')::INT AS photos_qty, nullif(trim(product_weight_g, ' '), '')::INT AS weight_g,
       nullif(trim(product_length_cm, ' '), '')::INT AS length_cm, nullif(trim(product_height_cm, ' '), '')::INT AS height_cm,
       nullif(trim(product_width_cm, ' '), '')::INT AS width_cm
FROM typed LEFT JOIN names ON pt = category_pt
