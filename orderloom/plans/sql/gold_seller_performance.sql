SELECT seller_id, seller_state, sum(price) AS revenue, count(DISTINCT order_id) AS orders, avg(price) AS avg_item_price
FROM gold_fact_order_items
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST
