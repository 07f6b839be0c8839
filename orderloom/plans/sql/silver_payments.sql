SELECT order_id, sum(payment_value) AS payment_value, count(DISTINCT payment_type) AS payment_type_count
FROM typed_payments
GROUP BY order_id
