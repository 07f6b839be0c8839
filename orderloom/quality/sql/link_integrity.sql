WITH links(child_table, child_column, children, parents) AS (
    VALUES
    ('raw_order_items', 'order_id',
     ARRAY(SELECT order_id FROM raw_order_items), ARRAY(SELECT order_id FROM raw_orders)),
    ('raw_payments', 'order_id', ARRAY(SELECT order_id FROM raw_payments), ARRAY(SELECT order_id FROM raw_orders)),
    ('raw_reviews', 'order_id', ARRAY(SELECT order_id FROM raw_reviews), ARRAY(SELECT order_id FROM raw_orders)),
    ('raw_order_items', 'product_id',
     ARRAY(SELECT product_id FROM raw_order_items), ARRAY(SELECT product_id FROM raw_products)),
    ('raw_order_items', 'seller_id',
     ARRAY(SELECT seller_id FROM raw_order_items), ARRAY(SELECT seller_id FROM raw_sellers)),
    ('raw_orders', 'customer_id',
     ARRAY(SELECT customer_id FROM raw_orders), ARRAY(SELECT customer_id FROM raw_customers)),
    ('raw_products', 'product_category_name',
     ARRAY(SELECT product_category_name FROM raw_products),
     ARRAY(SELECT product_category_name FROM raw_category_translation)),
    ('raw_customers', 'customer_zip_code_prefix',
     ARRAY(SELECT customer_zip_code_prefix FROM raw_customers),
     ARRAY(SELECT geolocation_zip_code_prefix FROM raw_geolocation)),
    ('raw_sellers', 'seller_zip_code_prefix',
     ARRAY(SELECT seller_zip_code_prefix FROM raw_sellers),
     ARRAY(SELECT geolocation_zip_code_prefix FROM raw_geolocation))
), child AS (
    SELECT child_table, child_column, unnest(children) AS key, true AS in_child FROM links
), parent AS (
    SELECT child_table, child_column, unnest(list_distinct(parents)) AS key, true AS in_parent FROM links
)
SELECT child_table, child_column,
       count(in_child) AS child_rows,
       count(in_child) FILTER (key IS NULL) AS null_rows,
       count(key) FILTER (in_parent IS NULL) AS orphan_rows,
       count(DISTINCT key) FILTER (in_parent IS NULL) AS orphan_keys,
       count(in_parent) FILTER (in_child IS NULL) AS unused_parent_keys
FROM (SELECT child_table, child_column FROM links)
LEFT JOIN (FROM child FULL JOIN parent USING (child_table, child_column, key)) USING (child_table, child_column)
GROUP BY ALL
