-- Customers of orders with trimmed text, lower-case cities and upper-case states.
SELECT trim(customer_id, ' ') AS customer_id, trim(customer_unique_id, ' ') AS customer_unique_id,
       trim(customer_zip_code_prefix, ' ') AS zip_prefix, lower(trim(customer_city, ' ')) AS city,
       upper(trim(customer_state, ' ')) AS state
FROM order_customers
