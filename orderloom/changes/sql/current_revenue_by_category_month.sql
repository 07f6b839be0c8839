SELECT strftime(purchase_date, '%Y-%m') AS year_month, category_english,
       sum(price) AS revenue, count(DISTINCT order_id) AS orders, count(*) AS items
FROM silver_order_items
LEFT JOIN current_orders USING (order_id)
LEFT JOIN silver_products USING (product_id)
GROUP BY ALL
