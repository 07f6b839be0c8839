SELECT strftime(purchase_date, '%Y-%m') AS year_month, customer_state, count(*) AS orders,
       count(delivery_days) AS delivered, avg(delivery_days) AS avg_delivery_days,
       quantile_cont(delivery_days, 0.5) AS median_days, quantile_cont(delivery_days, 0.9) AS p90_days,
       100 * avg(on_time_flag) FILTER (delivery_days IS NOT NULL) AS on_time_pct,
       avg(review_score) FILTER (delivery_days IS NOT NULL) AS avg_review
FROM gold_orders_enriched
GROUP BY ALL
