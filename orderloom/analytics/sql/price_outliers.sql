SELECT order_id, order_item_id, product_id, seller_id, price, median_price,
       CASE WHEN price::DECIMAL(28, 10) > 5 * median_price::DECIMAL(28, 10) THEN 'high'
            WHEN 5 * price::DECIMAL(28, 10) < median_price::DECIMAL(28, 10) THEN 'low' END AS direction
FROM silver_order_items
JOIN (
    SELECT product_id, median(price) AS median_price
    FROM silver_order_items
    GROUP BY product_id
    HAVING count(price) >= 5 AND median_price > 0
) USING (product_id)
WHERE direction IS NOT NULL
