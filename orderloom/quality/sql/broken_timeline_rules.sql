SELECT order_id, rule, order_status, purchase_date
FROM (
    SELECT order_id, order_status, purchase_date,
           order_purchase_timestamp IS NULL AS no_purchase_time,
           order_approved_at < order_purchase_timestamp AS approved_before_purchase,
           order_delivered_carrier_date < order_approved_at AS shipped_before_approval,
           order_delivered_customer_date < order_delivered_carrier_date AS delivered_before_shipped,
           order_delivered_customer_date < order_purchase_timestamp AS delivered_before_purchase,
           order_status = 'delivered' AND order_delivered_customer_date IS NULL AS delivered_without_time,
           order_status IS DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NOT NULL
               AS time_without_delivered,
           order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NULL
               AS delivered_without_estimate
    FROM silver_orders
) UNPIVOT (is_broken FOR rule IN (COLUMNS(* EXCLUDE (order_id, order_status, purchase_date))))
WHERE is_broken
