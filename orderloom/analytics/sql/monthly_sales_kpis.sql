WITH orders AS (
    SELECT date_trunc('month', purchase_date) AS month, order_revenue, customer_unique_id,
           month = min(month) OVER (PARTITION BY customer_unique_id) AS is_first_month
    FROM gold_orders_enriched
    LEFT JOIN silver_customers USING (customer_id)
    WHERE purchase_date IS NOT NULL
), months AS (
    SELECT month, count(is_first_month) AS orders, coalesce(sum(order_revenue), 0) AS revenue,
           avg(order_revenue) AS avg_order_value, count(DISTINCT customer_unique_id) AS buyers,
           count(DISTINCT customer_unique_id) FILTER (is_first_month) AS new_buyers
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM orders)
    LEFT JOIN orders USING (month)
    GROUP BY month
)
SELECT strftime(this.month, '%Y-%m') AS year_month, this.* EXCLUDE (month),
       CASE WHEN previous.revenue > 1e-7 THEN this.revenue / previous.revenue END AS month_ratio,
       CASE WHEN last_year.revenue > 1e-7 THEN this.revenue / last_year.revenue END AS year_ratio,
       sum(this.revenue) OVER (PARTITION BY year(this.month) ORDER BY this.month) AS revenue_ytd
FROM months AS this
LEFT JOIN months AS previous ON previous.month = this.month - INTERVAL 1 MONTH
LEFT JOIN months AS last_year ON last_year.month = this.month - INTERVAL 1 YEAR
