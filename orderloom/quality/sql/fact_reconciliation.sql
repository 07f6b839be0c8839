SELECT strftime(purchase_date, '%Y-%m') AS year_month,
       count(is_orphan) AS item_fact_items,
       round(coalesce(sum(price::DECIMAL(28, 8)), 0), 2)::DOUBLE AS item_fact_revenue,
       coalesce(sum(item_count), 0)::BIGINT AS order_fact_items,
       round(coalesce(sum(order_revenue::DECIMAL(28, 8)), 0), 2)::DOUBLE AS order_fact_revenue,
       count(*) FILTER (is_orphan) AS orphan_items,
       count(*) FILTER (is_empty) AS orders_without_items
FROM (
    SELECT purchase_date, price,
           NOT EXISTS (SELECT 1 FROM gold_orders_enriched AS known WHERE known.order_id = item.order_id) AS is_orphan
    FROM gold_fact_order_items AS item
    UNION ALL BY NAME
    SELECT purchase_date, item_count, order_revenue, item_count IS NULL AS is_empty FROM gold_orders_enriched
)
GROUP BY year_month
