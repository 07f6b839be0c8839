WITH sold AS (
    SELECT category_english, purchase_date AS day, sum(price::DECIMAL(28, 8)) AS amount
    FROM gold_fact_order_items
    WHERE purchase_date IS NOT NULL AND category_english IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT category_english, unnest(ARRAY(SELECT "Date" FROM gold_dim_date)) AS day
    FROM (SELECT DISTINCT category_english FROM sold)
)
SELECT category_english, day,
       round(coalesce(amount, 0), 2)::DOUBLE AS revenue,
       round(coalesce(sum(amount) OVER (series ROWS 6 PRECEDING), 0), 2)::DOUBLE AS revenue_7d,
       round(coalesce(sum(amount) OVER (series ROWS 27 PRECEDING), 0), 2)::DOUBLE AS revenue_28d,
       round(coalesce(sum(amount) OVER series, 0), 2)::DOUBLE AS revenue_to_date
FROM days
LEFT JOIN sold USING (category_english, day)
WINDOW series AS (PARTITION BY category_english ORDER BY day)
