WITH RECURSIVE labels(product_id, family_id) USING KEY (product_id) AS (
    SELECT DISTINCT product_id, product_id FROM raw_order_items WHERE product_id IS NOT NULL
    UNION ALL
    SELECT link.target, min(changed.family_id)
    FROM labels AS changed
    JOIN product_links AS link ON link.source = changed.product_id
    JOIN recurring.labels AS known ON known.product_id = link.target AND changed.family_id < known.family_id
    GROUP BY link.target
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size FROM labels
