SELECT category_english, round(sum(price::DECIMAL(28, 8)), 2)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders
FROM gold_fact_order_items
GROUP BY category_english
ORDER BY revenue DESC NULLS LAST, category_english
LIMIT 15
