WITH RECURSIVE pairs AS (
    SELECT DISTINCT order_id, review_id FROM order_reviews
    WHERE order_id IS NOT NULL AND review_id IS NOT NULL
), reached (order_id, origin) AS (
    SELECT order_id, min(order_id) OVER (PARTITION BY review_id) FROM pairs
    UNION
    SELECT b.order_id, origin
    FROM reached r JOIN pairs a ON a.order_id = r.order_id JOIN pairs b ON b.review_id = a.review_id
    WHERE origin < b.order_id
), grouped AS (
    SELECT order_id, min(origin) AS group_id FROM reached GROUP BY ALL
)
SELECT DISTINCT order_id, group_id,
       count(DISTINCT order_id) OVER (PARTITION BY group_id) AS group_orders,
       count(DISTINCT review_id) OVER (PARTITION BY group_id) AS group_reviews
FROM grouped JOIN pairs USING (order_id)
