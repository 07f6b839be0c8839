SELECT seller_id, count(*) AS orders, count(*) FILTER (order_status = 'canceled') AS canceled_orders,
       100 * avg((order_delivered_carrier_date > deadline)::INT) AS late_handover_pct,
       100 * avg(on_time_flag) AS on_time_pct, count(review_score) AS reviewed_orders, avg(review_score) AS avg_review
FROM (SELECT seller_id, order_id, min(shipping_limit_date) AS deadline FROM raw_order_items GROUP BY ALL)
JOIN silver_orders USING (order_id)
LEFT JOIN silver_reviews USING (order_id)
WHERE seller_id IS NOT NULL
GROUP BY seller_id
