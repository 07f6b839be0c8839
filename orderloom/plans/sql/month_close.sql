SELECT *,
       CASE WHEN previous_month_revenue > 0 THEN revenue / previous_month_revenue - 1 END AS growth_on_previous_month,
       CASE WHEN previous_year_revenue > 0 THEN revenue / previous_year_revenue - 1 END AS growth_on_previous_year
FROM (
    SELECT strftime(last_day, '%Y-%m') AS year_month, category_english,
           (sum(amount) FILTER (months_back = 0))::DOUBLE AS revenue,
           count(DISTINCT order_id) FILTER (months_back = 0) AS orders,
           count(*) FILTER (months_back = 0) AS items,
           (sum(amount) FILTER (months_back = 1))::DOUBLE AS previous_month_revenue,
           (sum(amount) FILTER (months_back = 12))::DOUBLE AS previous_year_revenue
    FROM (
        SELECT *, price::DECIMAL(28, 8) AS amount, date_diff('month', purchase_date, last_day) AS months_back
        FROM (SELECT *, (SELECT max("Date") FROM gold_dim_date) AS last_day FROM gold_fact_order_items)
    )
    WHERE months_back IN (0, 1, 12)
    GROUP BY last_day, category_english
)
