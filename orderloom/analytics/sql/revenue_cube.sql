SELECT grouping(year, category_english, customer_state)::INT AS rolled_up, year, category_english, customer_state,
       sum(price) AS revenue, sum(freight_value) AS freight, count(*) AS items, count(DISTINCT order_id) AS orders
FROM (SELECT *, year(purchase_date)::INT AS year FROM gold_fact_order_items)
GROUP BY CUBE (year, category_english, customer_state)
HAVING count(*) > 0
