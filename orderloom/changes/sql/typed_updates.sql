SELECT *,
       order_purchase_timestamp::DATE AS purchase_date,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS delivery_days,
       CASE WHEN order_delivered_customer_date IS NULL THEN NULL
            WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 1
            ELSE 0 END AS on_time_flag
FROM (
    SELECT raw_order_updates.* REPLACE (
        CASE WHEN regexp_full_match(order_purchase_timestamp, time_text)
             THEN try_cast(trim(order_purchase_timestamp) AS TIMESTAMP) END AS order_purchase_timestamp,
        CASE WHEN regexp_full_match(order_delivered_customer_date, time_text)
             THEN try_cast(trim(order_delivered_customer_date) AS TIMESTAMP) END AS order_delivered_customer_date,
        CASE WHEN regexp_full_match(order_estimated_delivery_date, time_text)
             THEN try_cast(trim(order_estimated_delivery_date) AS TIMESTAMP) END AS order_estimated_delivery_date
    )
    FROM raw_order_updates JOIN spellings ON true
)
