SELECT seller_id, rank, amount::DOUBLE AS revenue, amount / total AS revenue_share, through / total AS cumulative_share,
       CASE WHEN through - amount < 0.80 * total THEN 'A' WHEN through - amount < 0.95 * total THEN 'B' ELSE 'C' END
           AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS rank, sum(amount) OVER ranking AS through, sum(amount) OVER () AS total
    FROM (SELECT seller_id, round(revenue::DECIMAL(28, 8), 2) AS amount FROM gold_seller_performance)
    WHERE seller_id IS NOT NULL AND amount > 0
    WINDOW ranking AS (ORDER BY amount DESC, seller_id)
)
