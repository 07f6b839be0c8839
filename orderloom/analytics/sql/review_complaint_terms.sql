SELECT term, count(*) AS reviews, count(*) FILTER (review_score <= 2) AS low_reviews, avg(review_score) AS avg_score
FROM (
    SELECT review_score,
           unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(review_comment_message)), '\pL{3,}'))) AS term
    FROM (SELECT DISTINCT * FROM typed_reviews)
    WHERE review_score BETWEEN 1 AND 5
)
GROUP BY term
HAVING reviews >= 5
