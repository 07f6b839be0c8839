SELECT payment_type, count(*) AS payment_count, sum(payment_value) AS payment_value
FROM typed_payments
GROUP BY payment_type
