WITH bought AS (
    SELECT order_id, customer_unique_id, order_purchase_timestamp AS purchased_at,
           order_delivered_customer_date AS delivered_at, on_time_flag
    FROM silver_orders
    LEFT JOIN silver_customers USING (customer_id)
    WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), sales AS (
    SELECT * FROM bought
    JOIN (SELECT DISTINCT order_id, seller_id FROM raw_order_items WHERE seller_id IS NOT NULL) USING (order_id)
), history AS (
    SELECT sale.order_id, sale.seller_id, review.review_score,
           CASE WHEN past.delivered_at < sale.purchased_at AND past.delivered_at + INTERVAL 90 DAY >= sale.purchased_at
                THEN past.on_time_flag END AS recent_flag
    FROM sales AS sale
    JOIN sales AS past ON past.seller_id = sale.seller_id AND past.purchased_at < sale.purchased_at
    LEFT JOIN typed_reviews AS review
           ON review.order_id = past.order_id AND review.review_answer_timestamp < sale.purchased_at
    QUALIFY row_number() OVER (
        PARTITION BY sale.order_id, sale.seller_id, past.order_id
        ORDER BY review.review_creation_date DESC NULLS LAST, review.review_score DESC NULLS LAST
    ) = 1
), records AS (
    SELECT order_id, seller_id, count(*) AS orders, count(recent_flag) AS deliveries,
           100 * avg(recent_flag) AS on_time_pct, avg(review_score) AS avg_review
    FROM history
    GROUP BY ALL
)
SELECT order_id, seller_id, purchased_at, coalesce(orders, 0) AS seller_orders,
       coalesce(deliveries, 0) AS seller_deliveries_90d, on_time_pct AS seller_on_time_pct_90d,
       avg_review AS seller_avg_review,
       CASE WHEN customer_unique_id IS NOT NULL THEN (
           SELECT count(*) FROM bought AS past
           WHERE past.customer_unique_id = sales.customer_unique_id AND past.purchased_at < sales.purchased_at
       ) END AS buyer_orders
FROM sales
LEFT JOIN records USING (order_id, seller_id)
