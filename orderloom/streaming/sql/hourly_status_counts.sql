SELECT date_trunc('hour', changed_at) AS window_start, if(is_deleted, 'deleted', order_status) AS status,
       count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_updates
FROM raw_order_updates
GROUP BY ALL
