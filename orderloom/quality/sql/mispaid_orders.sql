SELECT order_id, order_status,
       round((coalesce(order_revenue, 0) + coalesce(order_freight, 0))::DECIMAL(28, 8) * 100)::BIGINT AS billed_cents,
       round(coalesce(payment_value, 0)::DECIMAL(28, 8) * 100)::BIGINT AS paid_cents,
       paid_cents - billed_cents AS difference_cents,
       CASE WHEN item_count IS NULL THEN 'no_items'
            WHEN payment_value IS NULL THEN 'no_payment'
            WHEN difference_cents > 0 THEN 'overpaid'
            ELSE 'underpaid' END AS finding
FROM gold_orders_enriched
WHERE order_id IS NOT NULL AND abs(difference_cents) > 1
