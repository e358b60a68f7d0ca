-- The order fact from the raw extracts.
WITH items AS (
  SELECT trim(order_id, ' ') AS order_id, count(*) AS items_count, count(DISTINCT trim(seller_id, ' ')) AS sellers_count,
         sum(price::DECIMAL(10,2)) AS items_value, sum(freight_value::DECIMAL(10,2)) AS freight_value
  FROM order_items GROUP BY 1
), paid AS (
  SELECT trim(order_id, ' ') AS order_id, sum(payment_value::DECIMAL(10,2)) AS payment_value,
         max(payment_installments::INT) AS max_installments,
         first(lower(payment_type) ORDER BY payment_value::DECIMAL(10,2) DESC, payment_sequential::INT) AS payment_type_primary
  FROM order_payments GROUP BY 1
), reviewed AS (
  SELECT trim(order_id, ' ') AS order_id, review_score::INT AS review_score FROM order_reviews
  QUALIFY row_number() OVER (PARTITION BY trim(order_id, ' ')
    ORDER BY nullif(trim(review_answer_timestamp, ' '), '')::TIMESTAMP DESC NULLS FIRST,
             nullif(trim(review_creation_date, ' '), '')::TIMESTAMP DESC NULLS FIRST, review_id) = 1
), placed AS (
  SELECT trim(order_id, ' ') AS order_id, trim(customer_id, ' ') AS customer_id, lower(trim(order_status, ' ')) AS order_status,
         order_purchase_timestamp::TIMESTAMP AS purchased_at,
         nullif(trim(order_delivered_customer_date, ' '), '')::TIMESTAMP AS arrived_at,
         order_estimated_delivery_date::TIMESTAMP AS promised_at
  FROM shop_orders
)
SELECT order_id, trim(customer_unique_id, ' ') AS customer_key, strftime(purchased_at, '%Y%m%d')::INT AS purchase_date_key,
       coalesce(items_count, 0) AS items_count, coalesce(sellers_count, 0) AS sellers_count,
       coalesce(items_value, 0) AS items_value, coalesce(freight_value, 0) AS freight_value,
       payment_value, payment_type_primary, max_installments, order_status = 'delivered' AS is_delivered,
       CASE WHEN order_status = 'delivered' THEN datediff('day', promised_at::DATE, arrived_at::DATE) END AS days_late,
       CASE WHEN order_status = 'delivered' THEN arrived_at::DATE > promised_at::DATE END AS is_late,
       review_score, upper(trim(customer_state, ' ')) AS customer_state, region AS customer_region
FROM placed JOIN order_customers c ON trim(c.customer_id, ' ') = placed.customer_id
LEFT JOIN items USING (order_id) LEFT JOIN paid USING (order_id) LEFT JOIN reviewed USING (order_id)
LEFT JOIN state_region r ON r.state = upper(trim(customer_state, ' '))
