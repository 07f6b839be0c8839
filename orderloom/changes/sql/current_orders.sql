SELECT *, NULL::BIGINT AS last_update_id
FROM silver_orders ANTI JOIN winning_updates USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, changed_at, received_at, is_deleted), update_id AS last_update_id
FROM winning_updates
WHERE NOT is_deleted
