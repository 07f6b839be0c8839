WITH cells AS (
    -- The outer joins give an empty table one row of nulls, which still names its columns.
    SELECT 'export_gold_fact_order_items' AS export_name, to_json(row) AS row,
           (SELECT count(*) FROM gold_fact_order_items) AS row_count
    FROM (SELECT 1) LEFT JOIN gold_fact_order_items AS row ON true
    UNION ALL
    SELECT 'export_gold_orders_enriched', to_json(row),
           (SELECT count(*) FROM gold_orders_enriched)
    FROM (SELECT 1) LEFT JOIN gold_orders_enriched AS row ON true
    UNION ALL
    SELECT 'export_gold_dim_date', to_json(row),
           (SELECT count(*) FROM gold_dim_date)
    FROM (SELECT 1) LEFT JOIN gold_dim_date AS row ON true
    UNION ALL
    SELECT 'export_gold_dim_product', to_json(row),
           (SELECT count(*) FROM silver_products)
    FROM (SELECT 1) LEFT JOIN silver_products AS row ON true
    UNION ALL
    SELECT 'export_gold_dim_customer', to_json(row),
           (SELECT count(*) FROM silver_customers)
    FROM (SELECT 1) LEFT JOIN silver_customers AS row ON true
    UNION ALL
    SELECT 'export_gold_dim_seller', to_json(row),
           (SELECT count(*) FROM silver_sellers)
    FROM (SELECT 1) LEFT JOIN silver_sellers AS row ON true
    UNION ALL
    SELECT 'export_gold_revenue_by_category_month', to_json(row),
           (SELECT count(*) FROM gold_revenue_by_category_month)
    FROM (SELECT 1) LEFT JOIN gold_revenue_by_category_month AS row ON true
    UNION ALL
    SELECT 'export_gold_seller_performance', to_json(row),
           (SELECT count(*) FROM gold_seller_performance)
    FROM (SELECT 1) LEFT JOIN gold_seller_performance AS row ON true
)
SELECT export_name, column_name, position::INT AS position, row_count,
       count(nullif(value, '')) AS filled_count,
       CASE WHEN column_name IN (
                'order_id', 'product_id', 'seller_id', 'customer_id', 'customer_unique_id', 'order_status',
                'product_category_name', 'category_english', 'customer_city', 'customer_state', 'seller_city',
                'seller_state', 'Month', 'YearMonth', 'Quarter', 'year_month')
            THEN coalesce(sum(length(value)), 0)::BIGINT END AS char_count
FROM (
    SELECT export_name, row_count, unnest(json_keys(row)) AS column_name,
           generate_subscripts(json_keys(row), 1) AS position, unnest(row ->> '$.*') AS value
    FROM cells
)
GROUP BY export_name, column_name, position, row_count
