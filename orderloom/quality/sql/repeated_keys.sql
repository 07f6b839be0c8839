SELECT source_table, key_text, key_number, count(*) AS row_count, count(DISTINCT version) AS version_count
FROM (
    SELECT 'raw_orders' AS source_table, order_id AS key_text, NULL::INT AS key_number, to_json(row) AS version
    FROM raw_orders AS row
    UNION ALL SELECT 'raw_customers', customer_id, NULL, to_json(row) FROM raw_customers AS row
    UNION ALL SELECT 'raw_products', product_id, NULL, to_json(row) FROM raw_products AS row
    UNION ALL SELECT 'raw_sellers', seller_id, NULL, to_json(row) FROM raw_sellers AS row
    UNION ALL SELECT 'raw_category_translation', product_category_name, NULL, to_json(row)
              FROM raw_category_translation AS row
    UNION ALL SELECT 'raw_order_items', order_id, order_item_id, to_json(row) FROM raw_order_items AS row
    UNION ALL SELECT 'raw_payments', order_id, payment_sequential, to_json(row) FROM raw_payments AS row
)
GROUP BY ALL
HAVING count(*) > 1
