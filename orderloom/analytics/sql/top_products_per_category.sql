SELECT category_english,
       row_number() OVER (PARTITION BY category_english ORDER BY revenue DESC, product_id)::INT AS rank,
       product_id, revenue, items, orders
FROM (
    SELECT category_english, product_id, round(sum(price::DECIMAL(28, 8)), 2)::DOUBLE AS revenue,
           count(*) AS items, count(DISTINCT order_id) AS orders
    FROM gold_fact_order_items
    WHERE category_english IS NOT NULL
    GROUP BY ALL
)
WHERE revenue IS NOT NULL
QUALIFY rank <= 10
