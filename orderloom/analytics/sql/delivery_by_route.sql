SELECT seller_state, customer_state, count(*) AS items, sum(freight_value) AS freight,
       count(DISTINCT order_id) AS orders, avg(delivery_days) FILTER (is_first) AS avg_delivery_days,
       100 * avg(on_time_flag) FILTER (is_first) AS on_time_pct
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, seller_state) = 1 AS is_first
    FROM gold_fact_order_items
    JOIN silver_orders USING (order_id)
)
GROUP BY ALL
