WITH cells AS (
    SELECT 'raw_orders' AS source_table, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_payments)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_reviews', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_reviews)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_sellers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sellers)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_geolocation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_geolocation)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_category_translation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_category_translation)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT source_table, column_name, value, count(*) AS copies FROM cells GROUP BY ALL
), columns AS (
    SELECT table_name AS source_table, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_') AND table_name != 'raw_order_updates'
)
SELECT source_table, column_name,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count,
       CASE WHEN is_text THEN coalesce(sum(copies) FILTER (trim(value, ' ') = ''), 0)::BIGINT END AS blank_count,
       CASE WHEN is_text THEN max(length(value))::INT END AS max_length
FROM columns
LEFT JOIN counted USING (source_table, column_name)
GROUP BY source_table, column_name, is_text
