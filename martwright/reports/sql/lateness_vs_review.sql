SELECT is_late, count(*) AS orders, count(review_score) AS reviewed_orders,
       avg(review_score) AS avg_review
FROM (SELECT DISTINCT order_id, is_late, review_score FROM delivery_mart)
GROUP BY ALL
