WITH stakes AS (
    SELECT order_id, seller_id,
           round(any_value(payment_value)::DECIMAL(28, 8) * 100)::HUGEINT AS order_cents,
           greatest(round(sum((coalesce(price, 0) + coalesce(freight_value, 0))::DECIMAL(28, 8)) * 100), 0)::BIGINT
               AS weight_cents
    FROM silver_order_items
    JOIN silver_payments USING (order_id)
    WHERE payment_value IS NOT NULL
    GROUP BY order_id, seller_id
), parts AS (
    SELECT *, if(sum(weight_cents) OVER (PARTITION BY order_id) = 0, 1, weight_cents) AS part FROM stakes
), shares AS (
    SELECT *, (order_cents * part % whole + whole) % whole AS remainder,
           (order_cents * part - remainder) // whole AS floor_cents
    FROM (SELECT *, sum(part) OVER (PARTITION BY order_id) AS whole FROM parts)
)
SELECT order_id, seller_id, weight_cents,
       (floor_cents + (row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, seller_id)
                       <= order_cents - sum(floor_cents) OVER (PARTITION BY order_id))::INT)::BIGINT AS paid_cents
FROM shares
