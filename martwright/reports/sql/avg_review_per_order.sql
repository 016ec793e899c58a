SELECT count(*) FILTER (is_first_item) AS orders,
       count(review_score) FILTER (is_first_item) AS reviewed_orders,
       avg(review_score) FILTER (is_first_item) AS avg_review,
       avg(review_score) AS item_weighted_review
FROM sold_items
