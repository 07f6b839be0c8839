SELECT order_id, sum(price) AS order_revenue, sum(freight_value) AS order_freight, count(*) AS item_count
FROM silver_order_items
GROUP BY order_id
