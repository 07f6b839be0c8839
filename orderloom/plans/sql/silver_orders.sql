SELECT *,
       order_purchase_timestamp::DATE AS purchase_date,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS delivery_days,
       CASE WHEN order_delivered_customer_date IS NULL THEN NULL
            WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 1
            ELSE 0 END AS on_time_flag
FROM typed_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
             order_delivered_customer_date, order_estimated_delivery_date
) = 1
