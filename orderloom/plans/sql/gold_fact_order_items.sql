SELECT order_id, order_item_id, purchase_date, product_id, category_english, seller_id, seller_state,
       customer_id, customer_state, price, freight_value
FROM silver_order_items
LEFT JOIN silver_orders USING (order_id)
LEFT JOIN silver_products USING (product_id)
LEFT JOIN silver_customers USING (customer_id)
LEFT JOIN silver_sellers USING (seller_id)
