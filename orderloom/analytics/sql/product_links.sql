SELECT product_a AS source, product_b AS target, orders_both AS weight FROM products_bought_together
UNION ALL
SELECT product_b, product_a, orders_both FROM products_bought_together
