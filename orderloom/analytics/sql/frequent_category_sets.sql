WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, category_english AS category, count(DISTINCT order_id) OVER () AS baskets
    FROM gold_fact_order_items
    WHERE order_id IS NOT NULL AND category_english != 'unknown'
), occurrences AS (
    SELECT order_id, baskets, [category] AS names FROM members
    UNION ALL
    SELECT order_id, baskets, list_append(names, category) AS longer
    FROM occurrences
    JOIN members USING (order_id, baskets)
    WHERE category > names[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(5, baskets / 2000)
)
SELECT array_to_string(names, '|') AS categories, len(names)::INT AS set_size, count(*) AS orders,
       orders / baskets AS support
FROM occurrences
WHERE len(names) >= 2
GROUP BY names, baskets
