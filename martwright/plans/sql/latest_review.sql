SELECT order_id, review_id, review_score, review_creation_date, review_answer_timestamp,
       count(*) OVER (PARTITION BY order_id) AS reviews
FROM order_reviews
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
             review_id NULLS FIRST, review_score NULLS FIRST
) = 1
