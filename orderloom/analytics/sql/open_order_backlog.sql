SELECT "Date" AS day, customer_state, count(*) AS open_orders,
       count(*) FILTER (order_estimated_delivery_date::DATE <= "Date") AS overdue_orders
FROM silver_orders
LEFT JOIN silver_customers USING (customer_id)
JOIN gold_dim_date ON purchase_date <= "Date" AND "Date" < coalesce(order_delivered_customer_date::DATE, 'infinity')
WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
GROUP BY ALL
