SELECT party, id, zip_prefix, radians(lat) AS lat, radians(lng) AS lng
FROM (
    SELECT party, id, min(repeat('0', 5 - length(prefix)) || prefix) AS zip_prefix
    FROM (
        SELECT 'customer' AS party, customer_id AS id, customer_zip_code_prefix AS prefix FROM raw_customers
        UNION ALL
        SELECT 'seller', seller_id, seller_zip_code_prefix FROM raw_sellers
    )
    WHERE id IS NOT NULL
    GROUP BY ALL
)
JOIN zip_centroids USING (zip_prefix)
