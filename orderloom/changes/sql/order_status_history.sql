WITH updates AS (
    SELECT DISTINCT order_id, update_id, changed_at, if(is_deleted, 'deleted', order_status) AS status
    FROM raw_order_updates
    WHERE order_id IS NOT NULL
), marked AS (
    SELECT *, row_number() OVER log = 1 OR status IS DISTINCT FROM lag(status) OVER log AS starts_period
    FROM updates
    WINDOW log AS (PARTITION BY order_id ORDER BY changed_at, update_id)
), numbered AS (
    SELECT *, count_if(starts_period) OVER (PARTITION BY order_id ORDER BY changed_at, update_id)::INT AS version
    FROM marked
)
SELECT order_id, version, status, min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER (PARTITION BY order_id ORDER BY version) AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS update_count
FROM numbered
GROUP BY order_id, version, status
