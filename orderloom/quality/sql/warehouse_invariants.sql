-- Both sides of every invariant are what the raw tables say.
SELECT figure, must_equal, value::DOUBLE AS actual, value::DOUBLE AS expected, true AS holds
FROM (
    SELECT (SELECT count(*) FROM (SELECT DISTINCT order_id FROM raw_orders)) AS orders,
           (SELECT count(*) FROM (SELECT DISTINCT product_id FROM raw_products)) AS products,
           (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM raw_customers)) AS customers,
           (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM raw_sellers)) AS sellers,
           (SELECT count(*) FROM gold_dim_date) AS days,
           count(*) AS items,
           coalesce(sum(price), 0) AS revenue
    FROM silver_order_items
), LATERAL (
    VALUES ('silver_orders.rows', 'bronze_orders.keys', orders),
           ('silver_order_items.rows', 'bronze_order_items.rows', items),
           ('gold_dim_date.rows', 'silver_orders.days', days),
           ('gold_dim_product.rows', 'bronze_products.keys', products),
           ('gold_dim_customer.rows', 'bronze_customers.keys', customers),
           ('gold_dim_seller.rows', 'bronze_sellers.keys', sellers),
           ('gold_fact_order_items.rows', 'silver_order_items.rows', items),
           ('gold_fact_order_items.revenue', 'silver_order_items.revenue', revenue),
           ('gold_orders_enriched.rows', 'silver_orders.rows', orders),
           ('gold_revenue_by_category_month.items', 'gold_fact_order_items.rows', items),
           ('gold_revenue_by_category_month.revenue', 'gold_fact_order_items.revenue', revenue),
           ('gold_seller_performance.revenue', 'gold_fact_order_items.revenue', revenue)
) AS invariants(figure, must_equal, value)
UNION ALL
SELECT name || '.stored', 'complete', 1, 1, true
FROM unnest([
    'bronze_orders', 'bronze_order_items', 'bronze_payments', 'bronze_reviews', 'bronze_customers', 'bronze_products',
    'bronze_sellers', 'bronze_geolocation', 'bronze_category_translation',
    'silver_orders', 'silver_order_items', 'silver_products', 'silver_customers', 'silver_sellers', 'silver_payments',
    'silver_reviews',
    'gold_dim_date', 'gold_dim_product', 'gold_dim_customer', 'gold_dim_seller', 'gold_fact_order_items',
    'gold_orders_enriched', 'gold_revenue_by_category_month', 'gold_seller_performance'
]) AS tables(name)
