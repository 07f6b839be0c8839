WITH days AS (
    SELECT "Date" AS day, count(purchase_date) AS orders
    FROM gold_dim_date
    LEFT JOIN silver_orders ON purchase_date = "Date"
    GROUP BY ALL
)
SELECT this.day, this.orders, median(earlier.orders) AS usual_orders,
       CASE WHEN this.orders = 0 THEN 'no_orders' WHEN this.orders < usual_orders THEN 'drop' ELSE 'spike' END
           AS finding
FROM days AS this
JOIN days AS earlier ON this.day - earlier.day IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY this.day, this.orders
HAVING count(*) >= 4
   AND (this.orders > 1.5 * usual_orders OR 1.5 * this.orders < usual_orders)
   AND abs(this.orders - usual_orders) > 3 * sqrt(greatest(usual_orders, 1))
