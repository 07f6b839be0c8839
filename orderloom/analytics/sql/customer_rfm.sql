SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM (
    SELECT customer_unique_id, (max(max(purchase_date)) OVER () - max(purchase_date))::INT AS recency_days,
           count(*) AS orders, round(sum(order_revenue::DECIMAL(28, 8)), 2)::DOUBLE AS revenue
    FROM personal_orders
    GROUP BY customer_unique_id
)
