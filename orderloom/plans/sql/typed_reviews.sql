SELECT raw_reviews.* REPLACE (
           CASE WHEN regexp_full_match(review_score, whole_text) THEN try_cast(review_score AS INT) END AS review_score
       ),
       raw_reviews.review_score AS score_text
FROM raw_reviews JOIN spellings ON true
