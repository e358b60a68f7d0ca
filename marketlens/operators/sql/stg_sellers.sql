-- Sellers with trimmed text, lower-case cities and upper-case states.
SELECT trim(seller_id, ' ') AS seller_id, trim(seller_zip_code_prefix, ' ') AS zip_prefix,
       lower(trim(seller_city, ' ')) AS city, upper(trim(seller_state, ' ')) AS state
FROM sellers
