WITH RECURSIVE links AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY source) AS share, count(DISTINCT source) OVER () AS products
    FROM product_links
), scores AS (
    SELECT 0 AS step, source AS product_id, count(*) AS link_count, 1 / products AS score
    FROM links
    GROUP BY source, products
    UNION ALL
    SELECT step + 1, target, count(*), 0.15 / products + 0.85 * sum(score * share)
    FROM scores
    JOIN links ON source = product_id
    WHERE step < 20
    GROUP BY step, target, products
)
SELECT product_id, link_count, score FROM scores WHERE step = 20
