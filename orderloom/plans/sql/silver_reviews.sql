SELECT order_id, review_score
FROM typed_reviews
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY review_creation_date DESC NULLS LAST, review_score DESC NULLS LAST
) = 1
