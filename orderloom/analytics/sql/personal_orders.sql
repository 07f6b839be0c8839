SELECT customer_unique_id, purchase_date, coalesce(order_revenue, 0) AS order_revenue
FROM gold_orders_enriched
JOIN silver_customers USING (customer_id)
WHERE purchase_date IS NOT NULL AND customer_unique_id IS NOT NULL
