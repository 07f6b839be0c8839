WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders, count(DISTINCT order_id) OVER () AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM raw_order_items)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
       a.orders AS orders_a, b.orders AS orders_b, orders_both / orders_a AS confidence,
       orders_both * a.baskets / (orders_a * orders_b) AS lift
FROM members AS a
JOIN members AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b, a.baskets
HAVING orders_both >= 2
