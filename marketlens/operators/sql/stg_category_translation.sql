-- Category names in lower case.
SELECT lower(trim(product_category_name, ' ')) AS category_pt, lower(trim(product_category_name_english, ' ')) AS category_en
FROM category_translation
