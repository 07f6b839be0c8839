SELECT year_month, payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders, sum(payment_value) AS paid,
       CASE WHEN any_value(month_total) > 1e-7 THEN paid / any_value(month_total) END AS paid_share,
       avg(payment_installments) AS avg_installments
FROM (
    SELECT *, strftime(purchase_date, '%Y-%m') AS year_month,
           sum(payment_value) OVER (PARTITION BY year_month) AS month_total
    FROM typed_payments
    LEFT JOIN silver_orders USING (order_id)
)
GROUP BY year_month, payment_type
