SELECT order_id, update_id AS last_update_id, changed_at, customer_id, order_status, purchase_date,
       delivery_days, on_time_flag
FROM winning_updates
WHERE NOT is_deleted
