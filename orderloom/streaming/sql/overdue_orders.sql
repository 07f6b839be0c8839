SELECT order_id, order_status, order_estimated_delivery_date,
       (clock::DATE - order_estimated_delivery_date::DATE)::INT AS overdue_days
FROM winning_updates
JOIN (SELECT max(changed_at) AS clock FROM raw_order_updates) ON order_estimated_delivery_date < clock
WHERE NOT is_deleted AND order_delivered_customer_date IS NULL
  AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
