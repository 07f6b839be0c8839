SELECT year_month, stage, count(*) AS orders, avg(hours) AS avg_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.95) AS p95_hours
FROM (
    SELECT strftime(purchase_date, '%Y-%m') AS year_month,
           epoch(order_approved_at - order_purchase_timestamp) / 3600 AS approval,
           epoch(order_delivered_carrier_date - order_approved_at) / 3600 AS handling,
           epoch(order_delivered_customer_date - order_delivered_carrier_date) / 3600 AS transit
    FROM silver_orders
    WHERE purchase_date IS NOT NULL
) UNPIVOT (hours FOR stage IN (approval, handling, transit))
WHERE hours >= 0
GROUP BY ALL
