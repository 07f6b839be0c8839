SELECT seller_id, seller_city, seller_state
FROM raw_sellers
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY seller_city, seller_state) = 1
