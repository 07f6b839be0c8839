SELECT product_id,
       product_category_name,
       coalesce((SELECT min(product_category_name_english)
                 FROM raw_category_translation AS translation
                 WHERE translation.product_category_name = product.product_category_name),
                'unknown') AS category_english,
       weight AS product_weight_g
FROM (
    SELECT *, CASE WHEN regexp_full_match(product_weight_g, number_text) THEN product_weight_g::DOUBLE END AS weight
    FROM raw_products JOIN spellings ON true
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_category_name, weight) = 1
) AS product
