SELECT raw_orders.* REPLACE (
    CASE WHEN regexp_full_match(order_purchase_timestamp, time_text)
         THEN try_cast(trim(order_purchase_timestamp) AS TIMESTAMP) END AS order_purchase_timestamp,
    CASE WHEN regexp_full_match(order_delivered_customer_date, time_text)
         THEN try_cast(trim(order_delivered_customer_date) AS TIMESTAMP) END AS order_delivered_customer_date,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, time_text)
         THEN try_cast(trim(order_estimated_delivery_date) AS TIMESTAMP) END AS order_estimated_delivery_date
)
FROM raw_orders JOIN spellings ON true
