WITH orders AS (
    SELECT *, strftime(min(purchase_date) OVER person, '%Y-%m') AS cohort_month,
           date_diff('month', min(purchase_date) OVER person, purchase_date)::INT AS months_since
    FROM personal_orders
    WINDOW person AS (PARTITION BY customer_unique_id)
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM orders GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT customer_unique_id) AS active_buyers,
       active_buyers / cohort_size AS retention, sum(order_revenue) AS revenue
FROM orders
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
