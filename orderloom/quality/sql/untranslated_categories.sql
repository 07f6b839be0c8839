SELECT product_category_name, count(DISTINCT [product.product_id]) AS products, count(item.product_id) AS items,
       sum(price) AS revenue
FROM silver_products AS product
LEFT JOIN silver_order_items AS item ON item.product_id = product.product_id
WHERE NOT EXISTS (
    SELECT 1 FROM raw_category_translation AS translation
    WHERE translation.product_category_name = product.product_category_name
      AND product_category_name_english IS NOT NULL
)
GROUP BY product_category_name
