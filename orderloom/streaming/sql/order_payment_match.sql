SELECT order_id,
       CASE WHEN orders.order_id IS NULL THEN 'awaiting_order'
            WHEN paid.order_id IS NULL THEN 'awaiting_payment'
            ELSE 'matched' END AS match_state,
       order_status, purchase_date, coalesce(payment_rows, 0) AS payment_rows, payment_value
FROM silver_orders AS orders
FULL JOIN (
    SELECT order_id, count(*) AS payment_rows, sum(payment_value) AS payment_value
    FROM typed_payments
    GROUP BY order_id
) AS paid USING (order_id)
WHERE order_id IS NOT NULL
