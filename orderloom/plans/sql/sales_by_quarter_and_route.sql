SELECT year(purchase_date)::INT AS year, 'Q' || quarter(purchase_date) AS quarter, item.customer_state, seller_state,
       sum(price) AS revenue, sum(product_weight_g) / 1000 AS weight_kg,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS buyers
FROM gold_fact_order_items AS item
LEFT JOIN silver_products USING (product_id)
LEFT JOIN silver_customers USING (customer_id)
WHERE purchase_date IS NOT NULL
GROUP BY ALL
