SELECT strftime(purchase_date, '%Y-%m') AS year_month, category_english,
       sum(price) AS revenue, count(DISTINCT order_id) AS orders, count(*) AS items
FROM gold_fact_order_items
GROUP BY ALL
