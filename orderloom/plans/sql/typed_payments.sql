SELECT raw_payments.* REPLACE (
    CASE WHEN regexp_full_match(payment_value, number_text) THEN payment_value::DOUBLE END AS payment_value
)
FROM raw_payments JOIN spellings ON true
