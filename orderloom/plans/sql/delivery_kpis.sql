SELECT round(avg(delivery_days)::DECIMAL(28, 12), 1)::DOUBLE AS avg_delivery_days,
       round((100 * avg(on_time_flag))::DECIMAL(28, 12), 1)::DOUBLE AS on_time_pct,
       round(avg(review_score)::DECIMAL(28, 12), 2)::DOUBLE AS avg_review
FROM gold_orders_enriched
WHERE delivery_days IS NOT NULL
