-- Rebuilds the known orders for every day.
WITH days AS (
    SELECT DISTINCT received_at::DATE AS as_of_day FROM raw_order_updates
), versions AS (
    SELECT order_id, NULL AS received_at, NULL AS changed_at, NULL AS update_id, false AS is_deleted,
           purchase_date, delivery_days, on_time_flag
    FROM silver_orders
    UNION ALL
    SELECT order_id, received_at, changed_at, update_id, is_deleted, purchase_date, delivery_days, on_time_flag
    FROM typed_updates
), known AS (
    SELECT *
    FROM days JOIN versions ON received_at IS NULL OR received_at::DATE <= as_of_day
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY as_of_day, order_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT as_of_day, strftime(purchase_date, '%Y-%m') AS year_month, count(*) AS orders,
       sum(coalesce(order_revenue, 0)) AS revenue, count(delivery_days) AS delivered,
       avg(delivery_days) AS avg_delivery_days,
       100 * avg(on_time_flag) FILTER (delivery_days IS NOT NULL) AS on_time_pct
FROM known LEFT JOIN order_item_totals USING (order_id)
WHERE NOT is_deleted AND purchase_date IS NOT NULL
GROUP BY ALL
