SELECT customer_id, customer_unique_id, customer_city, customer_state
FROM raw_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id, customer_city, customer_state) = 1
