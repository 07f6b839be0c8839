SELECT customer_id, order_id, purchase_date, order_status, delivery_days, on_time_flag,
       order_revenue, order_freight, item_count, payment_value, payment_type_count, review_score, customer_state
FROM silver_orders
LEFT JOIN order_item_totals USING (order_id)
LEFT JOIN silver_payments USING (order_id)
LEFT JOIN silver_reviews USING (order_id)
LEFT JOIN silver_customers USING (customer_id)
