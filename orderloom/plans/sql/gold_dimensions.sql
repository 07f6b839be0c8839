SELECT 'product' AS dimension, product_id AS member_id, product_category_name, category_english, product_weight_g
FROM silver_products
UNION ALL BY NAME
SELECT 'customer' AS dimension, customer_id AS member_id, customer_unique_id,
       customer_city AS city, customer_state AS state
FROM silver_customers
UNION ALL BY NAME
SELECT 'seller' AS dimension, seller_id AS member_id, seller_city AS city, seller_state AS state
FROM silver_sellers
