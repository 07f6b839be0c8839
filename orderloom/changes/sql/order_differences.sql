SELECT order_id,
       CASE WHEN old.order_id IS NULL THEN 'inserted' WHEN new.order_id IS NULL THEN 'deleted' ELSE 'updated' END
           AS change_type,
       CASE WHEN change_type = 'updated' THEN concat_ws(',',
           if(old.customer_id IS DISTINCT FROM new.customer_id, 'customer_id', NULL),
           if(old.order_status IS DISTINCT FROM new.order_status, 'order_status', NULL),
           if(old.order_purchase_timestamp IS DISTINCT FROM new.order_purchase_timestamp,
              'order_purchase_timestamp', NULL),
           if(old.order_approved_at IS DISTINCT FROM new.order_approved_at, 'order_approved_at', NULL),
           if(old.order_delivered_carrier_date IS DISTINCT FROM new.order_delivered_carrier_date,
              'order_delivered_carrier_date', NULL),
           if(old.order_delivered_customer_date IS DISTINCT FROM new.order_delivered_customer_date,
              'order_delivered_customer_date', NULL),
           if(old.order_estimated_delivery_date IS DISTINCT FROM new.order_estimated_delivery_date,
              'order_estimated_delivery_date', NULL)
       ) END AS changed_columns,
       old.order_status AS old_status,
       new.order_status AS new_status
FROM silver_orders AS old
FULL JOIN current_orders AS new USING (order_id)
WHERE order_id IS NOT NULL AND changed_columns IS DISTINCT FROM ''
