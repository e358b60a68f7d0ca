-- Volume of products whose three sizes are all known.
SELECT trim(product_id, ' ') AS product_key,
       nullif(trim(product_length_cm, ' '), '')::BIGINT * nullif(trim(product_height_cm, ' '), '')::BIGINT
         * nullif(trim(product_width_cm, ' '), '')::BIGINT AS volume_cm3
FROM products
