SELECT (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT AS delay_days,
       count(*) AS orders, count(review_score) AS reviewed_orders, avg(review_score) AS avg_review,
       100 * avg((review_score <= 2)::INT) AS low_score_pct
FROM silver_orders
LEFT JOIN silver_reviews USING (order_id)
GROUP BY ALL
