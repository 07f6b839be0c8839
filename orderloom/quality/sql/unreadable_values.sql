WITH cells AS (
    SELECT 'raw_orders' AS source_table, order_id AS record_id, column_name, raw_value
    FROM raw_orders UNPIVOT (raw_value FOR column_name IN (
        order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date
    ))
    UNION ALL
    SELECT 'raw_order_items', order_id, column_name, raw_value
    FROM raw_order_items UNPIVOT (raw_value FOR column_name IN (price, freight_value))
    UNION ALL SELECT 'raw_payments', order_id, 'payment_value', payment_value FROM raw_payments
    UNION ALL SELECT 'raw_reviews', order_id, 'review_score', review_score FROM raw_reviews
    UNION ALL SELECT 'raw_products', product_id, 'product_weight_g', product_weight_g FROM raw_products
)
SELECT source_table, column_name, record_id, raw_value, count(*) AS occurrences
FROM cells JOIN spellings ON true
WHERE trim(raw_value, ' ') != '' AND NOT CASE source_table
    WHEN 'raw_orders'
        THEN regexp_full_match(raw_value, time_text) AND try_cast(trim(raw_value) AS TIMESTAMP) IS NOT NULL
    WHEN 'raw_reviews' THEN regexp_full_match(raw_value, whole_text) AND try_cast(raw_value AS INT) IS NOT NULL
    ELSE regexp_full_match(raw_value, number_text) END
GROUP BY ALL
