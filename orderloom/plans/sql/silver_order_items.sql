SELECT raw_order_items.* REPLACE (
    CASE WHEN regexp_full_match(price, number_text) THEN price::DOUBLE END AS price,
    CASE WHEN regexp_full_match(freight_value, number_text) THEN freight_value::DOUBLE END AS freight_value
)
FROM raw_order_items JOIN spellings ON true
