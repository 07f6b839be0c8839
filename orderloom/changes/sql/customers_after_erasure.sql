-- For a cutoff of 2023-11-01.
WITH expired AS (
    SELECT customer_unique_id AS person
    FROM silver_orders JOIN silver_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
    GROUP BY person
    HAVING max(purchase_date) < DATE '2023-11-01'
), expired_ids AS (
    SELECT customer_id FROM silver_customers JOIN expired ON customer_unique_id = person
), kept_values AS (
    SELECT customer_id, count(customer_unique_id) + count(customer_city) + count(customer_zip_code_prefix) AS n
    FROM raw_customers ANTI JOIN expired ON customer_unique_id = person ANTI JOIN expired_ids USING (customer_id)
    GROUP BY customer_id
), kept_comments AS (
    SELECT customer_id, count(*) AS n
    FROM raw_reviews JOIN silver_orders USING (order_id) ANTI JOIN expired_ids USING (customer_id)
    WHERE nullif(review_comment_title, '') IS NOT NULL OR nullif(review_comment_message, '') IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id,
       CASE WHEN person IS NULL THEN customer_unique_id END AS customer_unique_id,
       CASE WHEN person IS NULL THEN customer_city END AS customer_city,
       customer_state, coalesce(kept_values.n, 0) AS bronze_values, coalesce(kept_comments.n, 0) AS commented_reviews
FROM silver_customers
LEFT JOIN expired ON customer_unique_id = person
LEFT JOIN kept_values USING (customer_id)
LEFT JOIN kept_comments USING (customer_id)
