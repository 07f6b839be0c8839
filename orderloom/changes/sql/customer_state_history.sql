WITH marked AS (
    SELECT customer_unique_id, customer_state, order_id, order_purchase_timestamp AS purchased,
           customer_state IS DISTINCT FROM lag(customer_state) OVER (
               PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id
           ) AS starts_period
    FROM silver_orders
    JOIN silver_customers USING (customer_id)
    WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
      AND customer_unique_id IS NOT NULL AND customer_state IS NOT NULL
), numbered AS (
    SELECT *, count_if(starts_period) OVER (PARTITION BY customer_unique_id ORDER BY purchased, order_id)::INT
              AS version
    FROM marked
)
SELECT customer_unique_id, version, customer_state, min(purchased) AS valid_from,
       lead(min(purchased)) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to, count(*) AS orders
FROM numbered
GROUP BY customer_unique_id, version, customer_state
